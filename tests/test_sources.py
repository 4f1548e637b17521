"""Readers of exported files, on files made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from carespark.schemas import resource_schema
from carespark.sources.ndjson import read_ndjson


def write(folder: str, name: str, docs: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs) + "\n")


def test_directory_reader_types_by_file_name(spark):
    root = tempfile.mkdtemp(prefix="carespark-ndjson-", dir="/tmp")
    write(root, "Questionnaire.0000.ndjson", [{"resourceType": "Questionnaire", "id": "q1"}])
    write(os.path.join(root, "more"), "Questionnaire.0001.ndjson", [{"resourceType": "Questionnaire", "id": "q2"}])
    write(root, "QuestionnaireResponse.0000.ndjson",
          [{"resourceType": "QuestionnaireResponse", "id": "r1", "unknownField": 1}])
    with open(os.path.join(root, "Observation.0000.ndjson"), "w") as fh:
        fh.write('{"resourceType": "Observation", "id": "o1", '
                 '"valueQuantity": {"value": 1234567890123.123456, "code": "g"}}\n')
    qs = read_ndjson(spark, root, "Questionnaire")
    assert sorted(r.id_versioned for r in qs.collect()) == ["Questionnaire/q1", "Questionnaire/q2"]
    assert [r.id for r in read_ndjson(spark, root, "QuestionnaireResponse").collect()] == ["r1"]
    obs = read_ndjson(spark, root, "Observation").first()
    assert str(obs.valueQuantity.value) == "1234567890123.123456"


def test_directory_reader_fails_on_malformed_lines(spark):
    root = tempfile.mkdtemp(prefix="carespark-ndjson-", dir="/tmp")
    with open(os.path.join(root, "Patient.0000.ndjson"), "w") as fh:
        fh.write('{"resourceType": "Patient", "id": "p1"}\n{"resourceType": "Patient", "id": \n')
    with pytest.raises(Exception):
        read_ndjson(spark, root, "Patient").collect()
    assert read_ndjson(spark, root, "Patient", mode="DROPMALFORMED").count() == 1


def test_nesting_limit(spark):
    def depth(dtype) -> int:
        n = 0
        while hasattr(dtype, "elementType"):
            n += 1
            dtype = {f.name: f.dataType for f in dtype.elementType.fields}.get("item")
        return n

    assert depth(resource_schema("Questionnaire")["item"].dataType) == 7
    assert depth(resource_schema("Questionnaire", max_nesting_level=5)["item"].dataType) == 6
    assert depth(resource_schema("QuestionnaireResponse", max_nesting_level=1)["item"].dataType) == 2


def test_stage_then_swap_keeps_the_previous_destination(spark):
    from carespark.sources.ndjson import write_ndjson

    root = tempfile.mkdtemp(prefix="carespark-land-", dir="/tmp")
    dest = os.path.join(root, "export")
    first = spark.createDataFrame(
        [("x/Patient.0000.ndjson", 0, '{"id": "a"}'), ("x/Condition.0000.ndjson", 0, '{"id": "c"}')],
        "file string, line_no bigint, value string",
    )
    write_ndjson(first, dest)
    second = spark.createDataFrame(
        [("x/Patient.0001.ndjson", 0, '{"id": "b"}'), ("x/Patient.0001.ndjson", 1, '{"id": "d"}')],
        "file string, line_no bigint, value string",
    )
    write_ndjson(second, dest)
    back = spark.read.text(dest)
    assert sorted((r.resource_type, r.value) for r in back.collect()) == [("Patient", '{"id": "b"}'), ("Patient", '{"id": "d"}')]
    kept = [n for n in os.listdir(root) if n.startswith("export.replaced-")]
    assert len(kept) == 1
    assert spark.read.text(os.path.join(root, kept[0])).count() == 2
    assert not [n for n in os.listdir(root) if ".staging-" in n]


def test_listed_files_are_fetched_per_file(spark):
    from carespark.sources.export_files import read_listed_files

    root = tempfile.mkdtemp(prefix="carespark-export-", dir="/tmp")
    write(root, "Patient.0000.ndjson", [{"resourceType": "Patient", "id": "p1"}, {"resourceType": "Patient", "id": "p2"}])
    with open(os.path.join(root, "Condition.0000.ndjson"), "w") as fh:
        fh.write('{"resourceType": "Condition", "id": "c1"}\n\n{"truncated"\n')
    urls = {t: f"file://{root}/{t}.0000.ndjson" for t in ["Patient", "Condition"]}
    manifests = spark.createDataFrame(
        [("2024-01-01T00:00:00Z", "made-up request", [("Patient", urls["Patient"], 2), ("Condition", urls["Condition"], 3),
                                                      ("Observation", f"file://{root}/missing.ndjson", 1)]),
         ("2024-01-02T00:00:00Z", "made-up request", None)],
        "transactionTime string, request string, output array<struct<type:string,url:string,count:bigint>>",
    )
    got = sorted((r.resource_type, r.file.rsplit("/", 1)[-1], r.line_no, r.value)
                 for r in read_listed_files(spark, manifests).collect())
    assert got == [
        ("Condition", "Condition.0000.ndjson", 0, '{"resourceType": "Condition", "id": "c1"}'),
        ("Condition", "Condition.0000.ndjson", 1, ""),
        ("Condition", "Condition.0000.ndjson", 2, '{"truncated"'),
        ("Patient", "Patient.0000.ndjson", 0, '{"resourceType": "Patient", "id": "p1"}'),
        ("Patient", "Patient.0000.ndjson", 1, '{"resourceType": "Patient", "id": "p2"}'),
    ]
    with pytest.raises(Exception):
        read_listed_files(spark, manifests, ignore_missing=False).collect()


def test_late_bundle_files(spark):
    import datetime

    from carespark.plans.bundles import late_files

    def doc(updated: str) -> str:
        return json.dumps({"resourceType": "Bundle", "entry": [
            {"resource": {"resourceType": "Patient", "id": "p", "meta": {"lastUpdated": updated}}},
            {"resource": {"resourceType": "Condition", "id": "c", "meta": {"lastUpdated": "2020-01-01T00:00:00Z"}}},
        ]})

    ts = datetime.datetime(2024, 1, 1, 12, 0, 0)
    docs = spark.createDataFrame(
        [("late.json", ts, doc("2024-01-01T14:00:00+01:00")),
         ("on_time.json", ts, doc("2024-01-01T12:00:00+01:00")),
         ("broken.json", ts, "{")],
        "path string, modified timestamp_ntz, value string",
    )
    got = [(r.path, r.latest_update, r.lag_seconds) for r in late_files(docs).collect()]
    assert got == [("late.json", "2024-01-01T14:00:00+01:00", 3600.0)]


def test_one_writer_per_table(spark):
    from carespark.plans.ingest import run_schema
    from carespark.sources.catalog import ensure_schema, replace_table, writer_lock

    root = tempfile.mkdtemp(prefix="carespark-lake-", dir="/tmp")
    schema = run_schema("lock_test")
    ensure_schema(spark, schema, root)
    name = f"{schema}.t"
    df = spark.createDataFrame([("a", 1)], "id string, v int")
    replace_table(df, name, root)
    folder = os.path.join(root, schema, "t")
    with writer_lock(spark, name):
        with pytest.raises(RuntimeError):
            replace_table(df, name, root)
    replace_table(spark.createDataFrame([("b", 2)], "id string, v int"), name, root)
    spark.catalog.refreshTable(name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("b", 2)]
    versions = [n for n in os.listdir(folder) if n.startswith("v-")]
    assert len(versions) == 2
