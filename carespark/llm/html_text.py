"""Render the visible text of web pages in the order and layout readers see.

A tree builder adds the tags that HTML lets authors leave out.  Visibility rules
drop scripts, styles and hidden elements, but keep what a hidden element shows
again.  What remains is laid out in lines: blocks begin on their own line,
paragraphs and headings keep a blank line around them, preformatted text keeps
its lines and spaces, list items get a bullet or their number, and table cells
are padded so that columns line up, also below cells that span several.  What
stands in a table outside its cells comes before the table, as in browsers;
what stands in a list outside its items is indented.

Null and empty pages give an empty text.  Pages are rendered whole, however
long, and repeated rows get the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carespark.llm.text import with_text_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title meta link datalist object iframe math audio video canvas desc defs metadata".split())
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tr ul caption thead tbody tfoot".split())
OWN_LINE = BLOCKS | {"option", "optgroup", "textarea"}
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote table ul ol dl figure".split())
# A start tag ends an open element of these names, up to the given parents.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
# Parts of a table, and where they may stand in it.
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PARTS = {
    **dict.fromkeys(("caption", "colgroup", *ROW_GROUPS), frozenset()),
    "col": frozenset({"colgroup"}),
    "tr": ROW_GROUPS,
    **dict.fromkeys(("td", "th"), ROW_GROUPS | {"tr"}),
}
# Elements that end before anything but these.
HOLDS_ONLY = {"head": frozenset("title meta link base script style noscript template".split()), "colgroup": frozenset({"col", "template"})}
_NO_DISPLAY = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
_WHOLE_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")
WIDEST_SPAN, TALLEST_SPAN = 1000, 65534
"""The most columns and rows that one cell can span in HTML."""
_SPACE = re.compile(r"[ \t\n\r\f]+")
MOST_NESTED = 200
"""Deeper elements join the one at this depth, so that layout never recurses without end."""


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    shown: bool = True
    """Whether text directly in the element shows; unlike ``visible``, elements inside can differ."""

    @property
    def visible(self) -> bool:
        if self.tag in UNSEEN:
            return False
        return not self.attributes or not ("hidden" in self.attributes or _NO_DISPLAY.search(self.attributes.get("style") or ""))

    def number(self, attribute: str, default: int) -> int:
        found = _WHOLE_NUMBER.match(self.attributes.get(attribute) or "")
        return int(found[1]) if found else default


class TreeBuilder(HTMLParser):
    """Builds the element tree and adds the end tags that the page leaves out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def _close(self, names: set[str] | frozenset[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in within:
                return
            if tag in names:
                del self.open[depth:]
                return

    def _add(self, element: Element) -> None:
        style = element.attributes.get("style")
        own = _VISIBILITY.findall(style) if style else None
        element.shown = own[-1].lower() == "visible" if own else self.open[-1].shown
        self.open[-1].children.append(element)
        if element.tag not in VOID and len(self.open) < MOST_NESTED:
            self.open.append(element)

    def _end_before(self, tag: str | None) -> None:
        """End a head or column group that cannot hold the tag, or text if None."""
        if tag not in HOLDS_ONLY.get(self.open[-1].tag, {tag}):
            self.open.pop()

    def _place_in_table(self, tag: str) -> None:
        """End what is open in the nearest table until the part fits, and add a row around a cell without one."""
        around = next((e.tag for e in reversed(self.open) if e.tag in ("table", "template")), None)
        if around == "table":
            while self.open[-1].tag != "table" and self.open[-1].tag not in TABLE_PARTS[tag]:
                self.open.pop()
            if tag in ("td", "th") and self.open[-1].tag != "tr":
                self._add(Element("tr"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "div", "table", "button"} if tag != "p" else {"td", "th", "table"})
        if tag in ENDED_BY:
            self._close(*ENDED_BY[tag])
        self._end_before(tag)
        if tag in TABLE_PARTS:
            self._place_in_table(tag)
        if tag == "form" and self.open[-1].tag in ("table", "tr", *ROW_GROUPS):
            return  # The rows belong to the table, not to a form between them.
        self._add(Element(tag, dict(attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in ("td", "th") and tag not in ("tr", "table", "tbody", "thead", "tfoot", "body"):
                return
            if self.open[depth].tag == "table" and tag != "body":
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_before(None)
        if self.open[-1].shown:
            self.open[-1].children.append(data)


class _Lines:
    """Lines of text under construction; blank lines are asked for and added once."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line = ""
        self.gap = False

    def word(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        self.line += text

    def end(self, gap: bool = False) -> None:
        if self.line.strip():
            self.put(self.line.rstrip(" "))
        self.line = ""
        self.gap |= gap

    def put(self, line: str) -> None:
        if self.gap and self.done:
            self.done.append("")
        self.gap = False
        self.done.append(line)


def _rows(table: Element) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and child.visible:
            if child.tag == "tr":
                yield child
            elif child.tag in ROW_GROUPS:
                yield from _rows(child)


def _outside_cells(part: Element) -> Iterator[Element | str]:
    for child in part.children:
        if isinstance(child, str) or child.tag not in TABLE_PARTS:
            yield child
        elif child.visible and (child.tag == "tr" or child.tag in ROW_GROUPS):
            yield from _outside_cells(child)


def _table(table: Element, out: _Lines) -> None:
    _lay_out(Element("div", children=list(_outside_cells(table))), out)
    out.end()
    for child in table.children:
        if isinstance(child, Element) and child.tag == "caption" and child.visible:
            _lay_out(child, out)
            out.end()
    grid = list(_placed(_rows(table)))
    cells = [cell for row in grid for cell in row]
    widths = [0] * max((column + 1 for column, _, _ in cells), default=0)
    for column, span, text in cells:
        if span == 1:
            widths[column] = max(widths[column], len(text))
    for column, span, text in cells:
        spanned = widths[column : column + span]
        widths[column + len(spanned) - 1] += max(0, len(text) - sum(spanned) - 2 * (len(spanned) - 1))
    begins = [0, *accumulate(width + 2 for width in widths)]
    for row in grid:
        line = ""
        for column, _, text in row:
            line = line.ljust(begins[column]) + text if text else line
        if line:
            out.put(line)


def _placed(rows: Iterator[Element]) -> Iterator[list[tuple[int, int, str]]]:
    """Column, spanned columns and text of the cells of each row, beside cells that reach down into it."""
    taken: dict[int, int] = {}
    for row in rows:
        placed, column, below = [], 0, {c: left - 1 for c, left in taken.items() if left > 1}
        for cell in row.children:
            if isinstance(cell, Element) and cell.tag in ("td", "th") and cell.visible:
                while column in taken:
                    column += 1
                across = min(max(cell.number("colspan", 1), 1), WIDEST_SPAN)
                down = min(cell.number("rowspan", 1), TALLEST_SPAN) or TALLEST_SPAN
                if down > 1:
                    below |= dict.fromkeys(range(column, column + across), down - 1)
                placed.append((column, across, " ".join(rendered(cell).split())))
                column += across
        taken = below
        yield placed


def _list(items: Element, out: _Lines) -> None:
    number = items.number("start", 1) - 1
    for is_item, group in groupby(items.children, lambda c: isinstance(c, Element) and c.tag == "li"):
        for item in group if is_item else [Element("div", children=list(group))]:
            if not item.visible:
                continue
            number = item.number("value", number + 1) if is_item else number
            mark = "  " if not is_item else f"{number}. " if items.tag == "ol" else "- "
            for k, line in enumerate(line for line in rendered(item).split("\n") if line):
                out.put((mark if k == 0 else " " * len(mark)) + line)


def _as_written(element: Element) -> str:
    """Text of a preformatted element with its own line breaks and spaces."""
    parts = []
    for child in element.children:
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif child.visible:
            inner = _as_written(child)
            parts.append(f"\n{inner}\n" if child.tag in BLOCKS else inner)
    return "".join(parts)


def _lay_out(element: Element, out: _Lines) -> None:
    for child in element.children:
        if isinstance(child, str):
            out.word(child)
        elif child.tag == "br":
            out.end()
        elif child.visible:
            block, spaced = child.tag in OWN_LINE, child.tag in SPACED
            if block:
                out.end(spaced)
            if child.tag == "table":
                _table(child, out)
            elif child.tag in ("ul", "ol"):
                _list(child, out)
            elif child.tag in ("pre", "textarea"):
                for line in _as_written(child).replace("\r\n", "\n").strip("\n").split("\n"):
                    out.put(line.rstrip())
            else:
                _lay_out(child, out)
            if block:
                out.end(spaced)


def rendered(element: Element) -> str:
    out = _Lines()
    _lay_out(element, out)
    out.end()
    return "\n".join(out.done)


def visible_text(html: str | None) -> str:
    """The text of a page as a reader sees it."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return rendered(builder.root)


def with_visible_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the visible text of each page."""
    return with_text_columns(pages, "text string", lambda: lambda column: [pa.array([visible_text(h.as_py()) for h in column], pa.string())], html, keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return with_visible_text(spark.read.parquet(f"{data_dir}/pages.parquet"), keep=["page_id", "url"])
