"""Queries without reference SQL, checked against brute-force answers, and
properties of the merge."""

from __future__ import annotations

import json
import math
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from carespark.plans import bundles, ingest, patients
from carespark.plans.ingest import merge_by_catalog, run_schema
from carespark.sources.catalog import writer_lock
from carespark.schemas import RESOURCE_TABLES
from carespark.sources.tables import read_table
from tests.conftest import data_dir, duck_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_patients_by_area_estimate(spark, folder):
    d = data_dir(folder)
    exact = {k: v for k, v in duck_rows(d, patients.PATIENTS_BY_AREA_EXACT_SQL).elements()}
    got = {r.area_code: r.patients_estimate for r in patients.approx_patients_by_area(spark, d).collect()}
    assert set(got) == set(exact)
    for area, n in exact.items():
        tolerance = 0.05 * n if n >= 1000 else 50
        assert abs(got[area] - n) <= tolerance


@pytest.mark.parametrize("folder", FOLDERS)
def test_any_five_patients(spark, folder):
    d = data_dir(folder)
    all_rows = {tuple(r) for r in read_table(spark, d, "patients").select("id", "gender", "birthDate").collect()}
    got = [tuple(r) for r in patients.any_five_patients(spark, d).collect()]
    assert len(got) == min(5, len(all_rows)) == len(set(got))
    assert set(got) <= all_rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_bundle_values_keep_every_digit(spark, folder):
    d = data_dir(folder)
    expected = []
    for path, value in duckdb.connect().execute(
        f"SELECT path, value FROM read_parquet('{d}/bundle_files.parquet')"
    ).fetchall():
        try:
            doc = json.loads(value, parse_float=Decimal)
        except ValueError:
            continue
        entries = doc.get("entry") if isinstance(doc, dict) else None
        if not isinstance(entries, list):
            continue
        links = {
            e.get("fullUrl"): "Patient/" + e["resource"]["id"]
            for e in entries
            if isinstance(e, dict) and isinstance(e.get("resource"), dict)
            and e["resource"].get("resourceType") == "Patient" and e.get("fullUrl") and e["resource"].get("id")
        }
        for e in entries:
            r = e.get("resource") if isinstance(e, dict) else None
            if not isinstance(r, dict) or r.get("resourceType") != "Observation":
                continue
            ref = (r.get("subject") or {}).get("reference")
            q = r.get("valueQuantity") or {}
            v = q.get("value")
            expected.append((path, r.get("id"), links.get(ref, ref),
                             Decimal(v).quantize(Decimal("0.000001")) if v is not None else None, q.get("code")))
    got = [tuple(r) for r in bundles.bundle_observation_values(spark, d).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_merging_a_batch_twice_changes_nothing(spark):
    d = data_dir("sf0.001")
    lines = read_table(spark, d, "ndjson_lines")
    base = {t: read_table(spark, d, RESOURCE_TABLES[t]) for t in ingest.MERGED_TYPES}
    root = tempfile.mkdtemp(prefix="carespark-lake-", dir="/tmp")
    schema = run_schema("merge_twice")
    merge_by_catalog(spark, lines, base, schema, root)
    first = {t: spark.sql(f"DESCRIBE FORMATTED {schema}.{RESOURCE_TABLES[t]}").where("col_name = 'Location'").first()[1]
             for t in ingest.MERGED_TYPES}
    counts = {t: spark.table(f"{schema}.{RESOURCE_TABLES[t]}").count() for t in ingest.MERGED_TYPES}
    merge_by_catalog(spark, lines, base, schema, root)
    second = {t: spark.sql(f"DESCRIBE FORMATTED {schema}.{RESOURCE_TABLES[t]}").where("col_name = 'Location'").first()[1]
              for t in ingest.MERGED_TYPES}
    assert first == second
    for t in ingest.MERGED_TYPES:
        merged = spark.table(f"{schema}.{RESOURCE_TABLES[t]}")
        assert merged.count() == counts[t] == merged.select("id").distinct().count()


def test_etl_rerun_keeps_the_view(spark):
    d = data_dir("sf0.001")
    fhir, sql = run_schema("etl_fhir"), run_schema("etl_sql")
    first = sorted(tuple(r) for r in ingest.covid_view_etl(spark, d, fhir, sql).collect())
    quarantine = spark.table(f"{fhir}.quarantine").count()
    second = sorted(tuple(r) for r in ingest.covid_view_etl(spark, d, fhir, sql).collect())
    assert first == second and len(first) > 0
    assert spark.table(f"{fhir}.quarantine").count() == quarantine
    assert not math.isnan(len(first))


@pytest.mark.parametrize("job", [ingest.bulk_export_ingest, ingest.covid_view_etl])
def test_missing_files_are_reported(spark, tmp_path, job):
    source, schema = Path(data_dir("sf0.001")), run_schema("missing")
    for table in source.glob("*.parquet"):
        if table.name != "ndjson_lines.parquet":
            (tmp_path / table.name).symlink_to(table)
    lines = read_table(spark, str(source), "ndjson_lines")
    lost = lines.agg({"file": "min"}).first()[0]
    lines.where(lines.file != lost).write.parquet(str(tmp_path / "ndjson_lines.parquet"))
    job(spark, str(tmp_path), schema)
    assert [r.url for r in spark.table(f"{schema}.missing_files").collect()] == [lost]


def test_merge_fails_without_changes_while_another_one_holds_a_table(spark, tmp_path):
    schema, root = run_schema("overlap"), f"file://{tmp_path}"
    lines = lambda i: spark.createDataFrame([("Patient.0001.ndjson", 1, f'{{"resourceType":"Patient","id":"{i}"}}')], "file string, line_no long, value string")
    merge_by_catalog(spark, lines("a"), {}, schema, root, ["Patient"])
    with writer_lock(spark, f"{schema}.patients"), pytest.raises(RuntimeError, match="another writer"):
        merge_by_catalog(spark, lines("b"), {}, schema, root, ["Patient"])
    assert [r.id for r in spark.table(f"{schema}.patients").collect()] == ["a"]
    merge_by_catalog(spark, lines("b"), {}, schema, root, ["Patient"])
    assert sorted(r.id for r in spark.table(f"{schema}.patients").collect()) == ["a", "b"]
