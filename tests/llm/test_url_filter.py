"""Address rules and vocabulary against plain SQL and worked cases."""

from __future__ import annotations

import pytest

from carespark.llm import url_filter
from tests.conftest import data_dir, duck_rows, rows_of

# Invented addresses.
CASES = [
    ("https://a.example.org/es/1", "example.org/es/", "block"),
    ("https://example.org/en/1?x", "example.org/en/1", "block"),
    ("https://Example.ORG/en/2", "org/", "allow"),
    ("https://casino.example.org/fr/", "org/", "allow"),
    ("https://example.org", None, "allow"),
    ("https://example.com/de/#top", "com/de/", "block"),
    ("https://notorg/", None, "allow"),
    ("https://casino.example.net/", None, "block"),
    ("https://essex-casinoland.example.net/", None, "allow"),
    ("https://cheap.example.net/cheap/cheap", None, "allow"),
    ("https://cheap-pills.example.net/", None, "block"),
    ("https://example.net/%70orn?q=1", None, "block"),
    ("https://example.net/" + "a/" * 50_000 + "free_loan", None, "block"),
    ("no scheme", None, "allow"),
    ("", None, "allow"),
    (None, None, "allow"),
]


def test_verdicts(spark):
    rows = [(k, url, "kept", "replaced") for k, (url, _, _) in enumerate(CASES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, note string, verdict string")
    got = url_filter.judged(pages).collect()
    assert len(got) == len(rows) and all(r.note == "kept" for r in got)
    assert {(r.page_id, r.rule, r.verdict) for r in got} == {(k, rule, verdict) for k, (_, rule, verdict) in enumerate(CASES)}
    assert url_filter.judged(pages.limit(0)).count() == 0


def test_longest_rule_wins_on_equal_length_the_longer_host():
    sites = url_filter.SiteRules({"b.com/": "allow", "com/ab/": "block", "com/a": "block"})
    assert sites.fitting("a.b.com", "/ab/") == "com/ab/"
    assert sites.fitting("b.com", "/ac") == "b.com/"
    assert sites.fitting("com", "/b") is None


def test_no_rules_and_no_vocabulary(spark):
    pages = spark.createDataFrame([("https://casino.example/",)], "url string")
    assert url_filter.judged(pages, {}, {}).first().verdict == "allow"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_match_sql(spark, folder):
    found = url_filter.page_verdicts(spark, data_dir(folder)).collect()
    got = rows_of((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in found)
    assert got == duck_rows(data_dir(folder), url_filter.PAGE_RULES_SQL)
