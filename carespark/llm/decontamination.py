"""Find benchmark items inside documents, also with small edits.

An item may differ from its copy by a share of its length.  Cut into one piece
more than that number of edits, at least one piece of a copy is unchanged.  An
automaton finds all pieces in one pass over each text; around every hit,
Myers' bit-parallel algorithm computes the edit distance of the whole item.

Texts and items are compared by their letters and digits, in lower case, with
one space for anything between and around them, so that an item is found as whole
words.  Items count with or without an id.  The benchmark is applied in blocks of bounded
size, each shared with all tasks.  Null and empty texts and items match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.text import free_name, with_text_columns

ERROR_SHARE = 0.05
BLOCK_CHARS = 4_000_000
LEAKS = "array<struct<item_id:long,distance:int>>"


def normalized(texts: pa.Array) -> list[str]:
    """Words in lower case with a space before, between and after them; empty without words."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")
    return [f" {t} " if t else "" for t in pc.utf8_trim(plain, " ").to_pylist()]


def errors_allowed(item: str, error_share: float) -> int:
    """Edits that a copy of a normalized item may have; the spaces around it do not count."""
    return int((len(item) - 2) * error_share)


def least_distance(pattern: str, text: str) -> int:
    """Smallest edit distance of the pattern to any part of the text."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = every, 0, len(pattern)
    best = score
    for c in text:
        equal = masks.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(across | plus) & every, plus & across
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & every, down << 1 & every
        plus, minus = down | ~(equal | minus | up) & every, up & (equal | minus)
    return best


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[int | None, str], ...], error_share: float) -> ahocorasick.Automaton:
    pieces: dict[str, list[tuple[int, int]]] = {}
    for number, (_, text) in enumerate(items):
        count = errors_allowed(text, error_share) + 1
        cuts = [len(text) * k // count for k in range(count + 1)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            pieces.setdefault(text[begin:end], []).append((number, end))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton


def leaks_in(text: str, items: tuple[tuple[int | None, str], ...], error_share: float) -> list[dict[str, int | None]]:
    """Items with a copy in a normalized text, and the distance of the first one found."""
    found: dict[int, int] = {}
    tried = set()
    for last, places in _automaton(items, error_share).iter(text):
        for number, end in places:
            item = items[number][1]
            errors = errors_allowed(item, error_share)
            begin = last + 1 - end
            if number in found or (number, begin) in tried or begin < -errors or begin + len(item) > len(text) + errors:
                continue
            tried.add((number, begin))
            distance = least_distance(item, text[max(0, begin - errors) : begin + len(item) + errors])
            if distance <= errors:
                found[number] = distance
    return [{"item_id": items[n][0], "distance": d} for n, d in sorted(found.items())]


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int | None, str], ...]]:
    """Normalized items in blocks of a few million characters."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = normalized(pa.array([row.text], pa.string()))[0]
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def with_leaks(documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, keep: list[str] | None = None, name: str = "leaks") -> DataFrame:
    """Add the column ``name``: the benchmark items found in each text, with their edit distance.

    A column of that name is replaced.
    """
    columns = [c for c in (documents.columns if keep is None else keep) if c != name]
    new = free_name(documents, "_new")
    found = documents.withColumn(name, F.array().cast(LEAKS))
    for items in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def search(texts: pa.Array, shared=shared) -> list[pa.Array]:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
            return [pa.array([leaks_in(t, shared.value, error_share) if t else [] for t in normalized(texts)], kind)]

        found = with_text_columns(found, f"{new} {LEAKS}", lambda search=search: search).withColumn(name, F.concat(name, new)).drop(new)
    return found.select(*columns, name)


def without_leaks(documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns as they were."""
    name = free_name(documents, "_leaks")
    return with_leaks(documents, benchmark, error_share, name=name).where(F.size(name) == 0).drop(name)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each benchmark item found in a document."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = with_leaks(documents.select("doc_id", "text"), benchmark, keep=["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.distance")
