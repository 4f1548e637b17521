"""Loading exports: downloads, landed files, locks and the account of every line."""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request

import pytest
from pyspark.sql import functions as F

from carespark.plans import ingest
from carespark.plans.ingest import run_schema
from carespark.sources import export_files
from carespark.sources.catalog import ensure_schema, writer_lock
from carespark.sources.ndjson import read_lines, read_ndjson, write_named_files
from carespark.sources.tables import read_table
from tests.conftest import data_dir

MANIFEST = "transactionTime string, request string, output array<struct<type:string,url:string,count:bigint>>"
LINES = "name string, line_no long, value string"


def test_every_landed_line_is_read_back_in_place(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.01"), "ndjson_lines").select(F.element_at(F.split("file", "/"), -1).alias("name"), "line_no", "value").dropDuplicates(["name", "line_no"])
    folder = write_named_files(lines, str(tmp_path / "landing"))
    assert [p.name for p in (tmp_path / "landing" / "Patient").glob("P*")]
    back = read_lines(spark, folder).select(F.element_at(F.split("file", "/"), -1).alias("name"), "line_no", "value")
    numbered = lines.withColumn("line_no", F.expr("row_number() over (partition by name order by line_no) - 1").cast("long"))
    assert back.count() == lines.count() and back.exceptAll(numbered).count() == 0
    patients = lines.where("name like 'Patient.%'").count()
    assert patients > 100 and read_ndjson(spark, folder, "Patient", mode="PERMISSIVE").count() == lines.where("name like 'Patient.%' and value rlike '[^ ]'").count()


def test_line_numbers_of_a_file_read_by_many_tasks(spark, tmp_path):
    values = [f"{k} " + "x" * (k % 50) for k in range(5000)]
    folder = write_named_files(spark.createDataFrame([("Patient.0000.ndjson", k, v) for k, v in enumerate(values)], LINES), str(tmp_path / "landing"))
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert {r.line_no: r.value for r in read_lines(spark, folder).collect()} == dict(enumerate(values))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)


def test_downloads_are_loaded_and_accounted_for(spark, tmp_path):
    # Made-up resources; one line is damaged on purpose.
    patient = [json.dumps({"resourceType": "Patient", "id": i, "meta": {"lastUpdated": t}}) for i, t in (("a", "2024-01-01"), ("a", "2024-02-01"), ("b", "bad"))]
    (tmp_path / "Patient.1.ndjson").write_text("\n".join([*patient, '{"id":']) + "\n")
    urls = [f"file://{tmp_path}/{n}" for n in ("Patient.1.ndjson", "Condition.1.ndjson")]
    manifests = spark.createDataFrame([("2024-01-01", "made up", [("Patient", urls[0], 4), ("Condition", urls[1], 1)])], MANIFEST)
    schema, root = run_schema("download"), f"file://{tmp_path}/lake"
    for inserted in (2, 0):
        report = {r.resource_type: tuple(r)[1:] for r in ingest.download_export(spark, manifests, {}, schema, root).collect()}
        assert report["Patient"] == (1, 0, 4, 1, 1, 2 - inserted, inserted, 2)
        assert report["Condition"] == (1, 1, 0, 0, 0, 0, 0, 0)
        assert len(report) == 5
    assert [tuple(r) for r in spark.table(f"{schema}.quarantine").select("file", "line_no").collect()] == [(urls[0], 3)]
    assert [r.url for r in spark.table(f"{schema}.missing_files").collect()] == [urls[1]]


def test_other_failed_downloads_raise(monkeypatch):
    def refused(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 403, "refused", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", refused)
    with pytest.raises(urllib.error.HTTPError):
        export_files._opened(urllib.request.Request("http://export.example/Patient.1.ndjson"))


def test_loads_of_one_schema_exclude_each_other_until_a_lock_expires(spark, tmp_path):
    schema = run_schema("locked")
    ensure_schema(spark, schema, f"file://{tmp_path}")
    with writer_lock(spark, f"{schema}.patients"):
        lock = next(tmp_path.glob("*.db/_locks/patients/1"))
        with pytest.raises(RuntimeError, match="another writer"):
            ingest.covid_view_etl(spark, data_dir("sf0.001"), schema)
        # As if the writer had been killed an hour ago.
        os.utime(lock, (time.time() - 3600,) * 2)
        with writer_lock(spark, f"{schema}.patients"), pytest.raises(RuntimeError, match="another writer"), writer_lock(spark, f"{schema}.patients"):
            pass
