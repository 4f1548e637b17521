"""Streamed Bundles become full rows, whatever their order and however often the stream restarts."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from carespark.operators.merge import merge_by_id
from carespark.plans.ingest import run_schema
from carespark.schemas import RESOURCE_TABLES, resource_schema
from carespark.sources import bundles as bd
from carespark.sources.ndjson import decode
from carespark.streaming.bundle_merge import STREAMED_TYPES, merge_streamed, typed_resources, unreadable_documents, winning_versions
from carespark.streaming.jobs import run_append
from tests.conftest import data_dir

DOCUMENTS = "path string, modified timestamp, value string"


def patient(name: str, updated: str | None, gender: str) -> dict:
    return {"fullUrl": f"urn:uuid:{name}", "resource": {"resourceType": "Patient", "id": name, "gender": gender, "meta": {"lastUpdated": updated}}}


def document(number: int, *entries) -> tuple:
    return f"b{number}.json", datetime.datetime(2024, 1, number), json.dumps({"resourceType": "Bundle", "entry": list(entries)})


# Made-up Bundles.  "gender" names the version that should win.
BUNDLES = [
    document(1, patient("late", "2024-03-01T00:00:00Z", "wins"), patient("tie", "2024-01-01", "older file")),
    document(2, patient("late", "2024-02-01", "older"), patient("tie", "2024-01-01T00:00:00Z", "same file, earlier"), patient("tie", "2024-01-01", "wins")),
    document(3, patient("own", "2024-01-01", "older than the table"), patient("own tie", "2024-05-01", "wins"), patient("undated", None, "loses")),
    document(4, patient("new", None, "wins"), {"resource": {"resourceType": "Patient", "id": 5}}, {"resource": {"resourceType": "Encounter", "id": "e"}}, 7),
    document(5, {"resource": {"resourceType": "Condition", "id": "c", "subject": {"reference": "urn:uuid:own"}}}, patient("own", "2023-01-01", "older")),
    ("broken.json", datetime.datetime(2024, 1, 6), '{"entry": ['),
    ("empty.json", datetime.datetime(2024, 1, 7), "{}"),
]


def test_versions_compete_the_same_way_in_any_order(spark, tmp_path):
    own = [("own", "2024-05-01"), ("own tie", "2024-05-01"), ("undated", "2020-01-01"), ("untouched", None)]
    lines = spark.createDataFrame([(json.dumps({"id": i, "gender": "table", "meta": {"lastUpdated": t}}),) for i, t in own], "value string")
    base = {"Patient": decode(lines, "Patient")}
    for run, order in enumerate((BUNDLES, BUNDLES[::-1])):
        source, root, schema = (str(tmp_path / f"{run}-{n}") for n in ("source", "root", "x"))
        schema = run_schema("bundle_merge")
        for part in (order[:3], order[3:], []):
            if part:
                spark.createDataFrame(part, DOCUMENTS).coalesce(1).write.mode("append").parquet(source)
            streamed = run_append(typed_resources(spark.readStream.schema(DOCUMENTS).parquet(source)), f"{root}/streamed", ["resource_type"])
            merge_streamed(spark, streamed, base, schema, root)
        got = {r.id: r.gender for r in spark.table(f"{schema}.patients").collect()}
        assert got == {"late": "wins", "tie": "wins", "own": "table", "own tie": "wins", "undated": "table", "untouched": "table", "new": "wins"}
        assert [r.subject.reference for r in spark.table(f"{schema}.conditions").collect()] == ["Patient/own"]
        for t in STREAMED_TYPES:
            assert spark.table(f"{schema}.{RESOURCE_TABLES[t]}").schema.simpleString() == resource_schema(t).simpleString()
        assert [r.path for r in unreadable_documents(streamed).collect()] == ["broken.json"]


def test_few_streamed_resources_are_merged_without_moving_the_table(spark, tmp_path):
    lines = spark.range(20_000).select(F.format_string('{"id": "made-up-%d", "meta": {"lastUpdated": "2024-01-01"}}', "id").alias("value"))
    decode(lines, "Patient").write.parquet(str(tmp_path / "patients"))
    current = spark.read.schema(resource_schema("Patient")).parquet(str(tmp_path / "patients"))
    streamed = typed_resources(spark.createDataFrame([document(1, patient("made-up-7", "2024-02-01", "wins"), patient("made-up-8", "2023-01-01", "older"))], DOCUMENTS))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        merged = merge_by_id(current, winning_versions(streamed, "Patient", current))
        assert merged.count() == 20_000 and [r.id for r in merged.where("gender is not null").collect()] == ["made-up-7"]
        assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_typed_resources_equal_those_of_exported_lines(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/bundle_files.parquet")
    entries = bd.bundle_entries(documents, keep=["path"])
    for t in STREAMED_TYPES:
        typed = entries.withColumn("patient_links", F.expr("filter(patient_links, x -> false)")).select(bd.typed_resource(t).alias("r")).where("r is not null").select("r.*")
        lines = entries.where(F.col("resource_type") == t).select(F.to_json("resource").alias("value"))
        assert typed.count() > 20 and typed.exceptAll(decode(lines, t)).count() == 0
