"""Texts must hold exactly one JSON value; large quantities still raise alerts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carespark.functions.documents import is_one_value, one_object
from carespark.operators import terminology
from carespark.operators.terminology import Concept, at_or_below
from carespark.plans.ingest import select_export
from carespark.sources.bundles import bundle_entries
from carespark.sources.ndjson import accepted, classify
from carespark.streaming.jobs import bmi_alerts, ndjson_file_lines

# Damaged lines made up for the test.
DAMAGED = ['{"id":"a"} xyz', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', '{"id":"a"}]', '{"id":', "", None]


def test_only_whole_values_parse(spark):
    rows = spark.createDataFrame([(t,) for t in [*DAMAGED, '{"id":"a"}', " [1] "]], "t string")
    got = rows.select(is_one_value(F.col("t")).alias("v"), one_object(F.col("t")).isNotNull().alias("o")).collect()
    assert [(bool(r.v), r.o) for r in got] == [(False, False)] * len(DAMAGED) + [(True, True), (True, False)]


def test_documents_of_any_size_give_their_rows(spark):
    """A made-up Bundle of 150 MB, and a line of that size."""
    entry = F.concat(F.lit('{"resource":{"resourceType":"Condition","id":"'), F.lit("%s"), F.lit('","note":"'), F.repeat(F.lit("x"), 1_000_000), F.lit('"}}'))
    entries = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(150)), lambda k: F.replace(entry, F.lit("%s"), k.cast("string"))), ",")
    document = F.concat(F.lit('{"id":"big","entry":['), entries, F.lit("]}"))
    rows = spark.range(1).select(F.lit("f/Patient.0000.ndjson").alias("file"), document.alias("value"))
    assert bundle_entries(rows, keep=["file"]).agg(F.count_distinct(F.expr("variant_get(resource, '$.id', 'string')"))).first()[0] == 150
    assert [(r.id, r.reason) for r in classify(rows).select("id", "reason").collect()] == [("big", None)]


def test_each_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("f/Patient.0000.ndjson", 0, "{}")], "file string, line_no long, value string")
    for frame in (accepted(lines).select("id", "id_versioned", "version_id", "last_updated"), select_export(lines, ["Patient"], "2024-01-01")):
        assert frame._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_blank_last_line_is_a_line(spark):
    files = spark.createDataFrame([("f", "x\n\n"), ("g", "x\n")], "file string, value string")
    assert sorted((r.file, r.line_no, r.value) for r in ndjson_file_lines(files).collect()) == [("f", 0, "x"), ("f", 1, ""), ("g", 0, "x")]


def test_large_body_mass_raises_an_alert(spark):
    def entry(name, value):
        return f'{{"resource":{{"resourceType":"Observation","id":"{name}","code":{{"coding":[{{"system":"http://loinc.org","code":"39156-5"}}]}},"valueQuantity":{{"value":{value},"code":"kg/m2"}}}}}}'

    document = '{"entry":[' + ",".join([entry("big", "12345678901234567.123456"), entry("low", "20"), entry("high", "31"), entry("minus", "-12345678901234567")]) + "]}"
    bundles = spark.createDataFrame([("p", "m", document)], "path string, modified string, value string")
    units = spark.createDataFrame([("kg/m2", "g/m2", Decimal("1000"))], "code string, canonical_code string, factor decimal(19,9)")
    assert {r.id: r.value for r in bmi_alerts(bundles, units).collect()} == {"big": Decimal("12345678901234567.123456"), "high": Decimal("31")}


def test_looking_up_a_concept_does_not_close_the_hierarchy(spark, monkeypatch):
    monkeypatch.setattr(terminology, "all_pairs", lambda edges: pytest.fail("the whole hierarchy was closed"))
    edges = spark.createDataFrame([("s", "b", "a", None), ("s", "c", "b", None), ("s", "z", "y", None)], "system string, child string, parent string, display string")
    codes, rows = at_or_below(edges, [Concept("s", "a", "A"), Concept("s", "y", "Y")])
    assert sorted((r.code, r.label) for r in codes.collect()) == [("a", "A"), ("b", "A"), ("c", "A"), ("y", "Y"), ("z", "Y")]
    assert rows == 5
