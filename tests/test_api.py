"""Library helpers used directly by callers, on rows made up for each test."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carespark.functions.codings import coding, first_coding, parse_coding
from carespark.functions.collections import any_true, where_items
from carespark.functions.terminology import register_subsumes
from carespark.operators.terminology import Concept
from carespark.plans.ingest import merge_by_catalog, run_schema
from carespark.sources.tables import DataSource, catalog_source
from tests.conftest import data_dir
from tests.helpers import SNOMED, edges, resources


def test_collection_helpers(spark):
    df = spark.createDataFrame([([1, 5, 7], [True, None]), ([], None), (None, [False])], "v array<int>, b array<boolean>")
    out = df.select(where_items(F.col("v"), lambda x: x > 3).alias("w"), any_true(F.col("b")).alias("t")).collect()
    assert [(r.w, r.t) for r in out] == [([5, 7], True), ([], False), (None, False)]


def test_coding_helpers(spark):
    assert parse_coding("http://snomed.info/sct|56265001") == (SNOMED, "56265001")
    with pytest.raises(ValueError):
        parse_coding("56265001")
    rows = resources(spark, "Condition", [{"id": "a", "code": {"coding": [{"system": SNOMED, "code": "x"}]}}, {"id": "b"}])
    got = {r.id: r.c for r in rows.select("id", first_coding(F.col("code")).getField("code").alias("c")).collect()}
    assert got == {"a": "x", "b": None}
    lit = spark.range(1).select(coding(SNOMED, "x").alias("c")).first().c
    assert (lit.system, lit.code, lit.display) == (SNOMED, "x", None)


def test_sql_subsumes(spark):
    e = edges(spark, [(SNOMED, "child", "parent", None), (SNOMED, "parent", "top", None)])
    register_subsumes(spark, "is_above_child", e, Concept(SNOMED, "child", "C"))
    got = spark.sql(
        "SELECT is_above_child(array(struct(NULL, 'http://snomed.info/sct', NULL, 'top', NULL, NULL))) AS a, "
        "is_above_child(array(struct(NULL, 'http://snomed.info/sct', NULL, 'other', NULL, NULL))) AS b"
    ).first()
    assert (got.a, got.b) == (True, False)


def test_sources(spark):
    d = data_dir("sf0.001")
    ds = DataSource(spark, d)
    assert ds.read("Patient").count() == ds.table("patients").count()
    schema = run_schema("catalog_source")
    merge_by_catalog(spark, ds.table("ndjson_lines"), {t: ds.read(t) for t in ["Patient"]}, schema,
                     tempfile.mkdtemp(prefix="carespark-lake-", dir="/tmp"), types=["Patient"])
    opened = catalog_source(spark, schema)
    assert set(opened) == {"Patient"} and opened["Patient"].count() > 0


def test_command_line_runs_a_job(spark, tmp_path_factory):
    from carespark.__main__ import JOBS, main

    assert "covid_view" in JOBS
    out = str(tmp_path_factory.mktemp("cli") / "counts")
    assert main(["patients_by_gender", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == read_patients_gender_count(spark)


def read_patients_gender_count(spark) -> int:
    return spark.read.parquet(data_dir("sf0.001") + "/patients.parquet").select("gender").distinct().count()
