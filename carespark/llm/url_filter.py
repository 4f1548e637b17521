"""Judge web addresses by site rules and by the words in them.

A rule names a host with a path, such as ``example.org/shop/``.  It fits that
host and all its subdomains where the address's path starts with the rule's;
the longest fitting rule decides.  All other addresses are judged by a
weighted vocabulary.  One automaton finds its terms in a single pass over the
address; a term counts only where no letter stands beside it, so ``sex`` is not
found in ``essex``.  A strict term weighs enough to reject an address alone, and
several different soft terms do so together, while repeats of one do not.

Null addresses and those without ``://`` have an empty host and path, fit no
rule and hold no terms beyond their own text.  Very long addresses are read
whole.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote_plus

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carespark.llm.text import with_text_columns

ALLOW, BLOCK = "allow", "block"

# Each rule: host and path, and its verdict.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

STRICT_TERMS = """
camgirl camgirls casino casinos cialis escorts hentai milf phishing porn porno pornos pornstar
sexcam sexcams viagra warez xxx xnxx xvideos
""".split()

SOFT_TERMS = """
adult ads adserver bet bets betting bonus cheap click crack cracked deals dating diet discount
download escort farm forex free gambling girls hack hot jackpot keygen loan loans lottery nude
payday pharmacy pill pills poker popup prize promo replica serial sex sexy slots spam torrent
track tracker tracking win winner
""".split()

STRICT_WEIGHT, SOFT_WEIGHT, REJECTED_FROM = 2, 1, 2

VOCABULARY = {**dict.fromkeys(SOFT_TERMS, SOFT_WEIGHT), **dict.fromkeys(STRICT_TERMS, STRICT_WEIGHT)}

COLUMNS = "host string, path string, rule string, terms array<string>, weight int, verdict string"

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """What stands between ``://`` and the path, with A to Z in lower case, and the path up to ``?`` or ``#``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest[: min((at for at in map(rest.find, "?#") if at >= 0), default=len(rest))]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class SiteRules:
    """Rules by host; a lookup takes one step for each part of the host."""

    def __init__(self, rules: Mapping[str, str]) -> None:
        self.verdicts = rules
        self.paths: dict[str, list[str]] = {}
        for rule in rules:
            host, slash, path = rule.partition("/")
            self.paths.setdefault(host.translate(_LOWER), []).append(slash + path)

    def fitting(self, host: str, path: str) -> str | None:
        """The longest rule that fits; of equally long ones, that of the longer host."""
        best = None
        while host:
            for start in self.paths.get(host, ()):
                if path.startswith(start) and (best is None or len(host + start) > len(best)):
                    best = host + start
            host = host.partition(".")[2]
        return best


def term_finder(vocabulary: Mapping[str, int]) -> Callable[[str], list[str]]:
    """A function that lists the different terms of a text, each with no letter beside it."""
    automaton = ahocorasick.Automaton()
    for term in vocabulary:
        automaton.add_word(term, term)
    if not vocabulary:
        return lambda text: []
    automaton.make_automaton()

    def found(text: str) -> list[str]:
        edged = f" {text} "
        return sorted({term for last, term in automaton.iter(edged) if not edged[last + 1].isalpha() and not edged[last - len(term)].isalpha()})

    return found


def judged(pages: DataFrame, rules: Mapping[str, str] = SITE_RULES, vocabulary: Mapping[str, int] = VOCABULARY, rejected_from: int = REJECTED_FROM, url: str = "url", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``terms``, ``weight`` and ``verdict`` to each address.

    ``terms`` are the different vocabulary terms in the address, also in
    escaped form, and ``weight`` is their sum; ``rejected_from`` and more
    blocks it unless a rule says otherwise.  Columns of the same names are
    replaced, all others kept, or those in ``keep``.
    """

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        sites, terms_in = SiteRules(rules), term_finder(vocabulary)

        def judge(urls: pa.Array) -> list[pa.Array]:
            rows = []
            for value in urls.to_pylist():
                host, path = host_and_path(value)
                rule = sites.fitting(host, path)
                terms = terms_in(unquote_plus(value or "").lower())
                weight = sum(vocabulary[t] for t in terms)
                rows.append((host, path, rule, terms, weight, sites.verdicts[rule] if rule else BLOCK if weight >= rejected_from else ALLOW))
            kinds = (pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.int32(), pa.string())
            return [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]

        return judge

    return with_text_columns(pages, COLUMNS, compute, url, keep)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    found = judged(spark.read.parquet(f"{data_dir}/pages.parquet"), keep=["page_id"])
    return found.select("page_id", "host", "path", "rule", "verdict", "terms", "weight")


PAGE_RULES_SQL = r"""WITH parts AS (
  SELECT page_id, CASE WHEN position('://' IN url) > 0 THEN substring(url, position('://' IN url) + 3) ELSE '' END AS rest
  FROM pages),
split AS (
  SELECT page_id, regexp_extract(rest, '^[^/?#]*') AS raw_host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts),
addresses AS (
  SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM split),
rules(host, path, verdict) AS (VALUES
  ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
fits AS (
  SELECT a.page_id, r.host || r.path AS rule, r.verdict,
         row_number() OVER (PARTITION BY a.page_id ORDER BY length(r.host || r.path) DESC) AS place
  FROM addresses a JOIN rules r ON ('.' || a.host) LIKE ('%.' || r.host) AND starts_with(a.path, r.path))
SELECT a.page_id, a.host, a.path, f.rule, f.verdict AS rule_verdict
FROM addresses a LEFT JOIN fits f ON f.page_id = a.page_id AND f.place = 1"""
