"""Joins and row tests keep their results whichever way the size checks send them."""

from __future__ import annotations

import pytest

from carespark.operators.joins import spread_left_join
from carespark.operators.terminology import flag_coded
from carespark.plans.ingest import ndjson_encode, run_schema
from carespark.schemas import RESOURCE_TABLES
from tests.conftest import data_dir


@pytest.mark.parametrize("hot_rows", [100, 10**6])
def test_hot_and_missing_keys(spark, hot_rows):
    many = spark.createDataFrame([(k, "hot" if k < 900 else None if k < 1100 else f"k{k}") for k in range(1200)], "n int, key string")
    one = spark.createDataFrame([("hot", 1), ("k1150", 2), ("unused", 3)], "key string, v int")
    got = {r.n: (r.key, r.v) for r in spread_left_join(many, one, "key", hot_rows).collect()}
    assert got == {r.n: (r.key, {"hot": 1, "k1150": 2}.get(r.key)) for r in many.collect()}
    assert spread_left_join(many, one, "key", hot_rows).count() == 1200


@pytest.mark.parametrize("most_in_row", [0, 100])
def test_codes_are_found_in_the_row_or_by_join(spark, most_in_row):
    rows = [("a", [("s", "1"), ("s", "2")]), ("b", [("t", "1")]), ("c", [(None, "1"), ("s", None)]), ("d", []), ("e", None)]
    df = spark.createDataFrame(rows, "id string, coding array<struct<system:string,code:string>>")
    codes = spark.createDataFrame([("s", "1"), ("s", "2"), ("t", "2"), ("s", None)], "system string, code string")
    assert {r.id: r.hit for r in flag_coded(df, "coding", codes, "hit", most_in_row=most_in_row).collect()} == {"a": True, "b": False, "c": False, "d": False, "e": False}


def test_exported_lines_become_typed_tables(spark):
    schema = run_schema("typed")
    listed = ndjson_encode(spark, data_dir("sf0.001"), schema)
    for rtype, table in RESOURCE_TABLES.items():
        if rtype != "Questionnaire":
            typed = spark.table(f"{schema}.{table}").select("id_versioned")
            assert typed.exceptAll(listed.where(listed.resource_type == rtype).select("id_versioned")).count() == 0
            assert typed.count() == listed.where(listed.resource_type == rtype).count() > 0
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/ndjson_lines.parquet")
    assert spark.table(f"{schema}.quarantine").count() == lines.count() - listed.count()
