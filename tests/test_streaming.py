"""Streaming jobs over Bundle files written by the test.

Bundles, patients and codes here are made up for the test.  Files arrive in
two deliveries; the second run restarts on the first run's checkpoint.
"""

from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from carespark.sources import bundles as bd
from carespark.streaming import jobs

SNOMED = "http://snomed.info/sct"


def bundle(i: int, gender: str | None, conditions: int) -> dict:
    pid = f"p{i}"
    entries = [{"fullUrl": f"urn:uuid:{pid}",
                "resource": {"resourceType": "Patient", "id": pid, "gender": gender,
                             "meta": {"lastUpdated": f"2024-01-0{1 + i % 9}T00:00:00Z"}}}]
    for k in range(conditions):
        entries.append({"fullUrl": f"urn:uuid:c{i}-{k}",
                        "resource": {"resourceType": "Condition", "id": f"c{i}-{k}",
                                     "subject": {"reference": f"urn:uuid:{pid}"},
                                     "code": {"coding": [{"system": SNOMED, "code": f"code{k}"}]}}})
    entries.append({"resource": {"resourceType": "Observation", "id": f"o{i}",
                                 "subject": {"reference": f"Patient/{pid}"},
                                 "valueQuantity": {"value": "BIG_NUMBER", "code": "kg/m2"}}})
    return {"resourceType": "Bundle", "entry": entries}


def as_text(doc: dict, indent: int | None = None) -> str:
    """JSON text with the 23-digit value written exactly."""
    return json.dumps(doc, indent=indent).replace('"BIG_NUMBER"', "12345678901234567.123456")


def write_files(folder: str, docs: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in docs.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)


def docs(start: int, stop: int) -> dict[str, str]:
    out = {}
    for i in range(start, stop):
        gender = [None, "female", "male", " male"][i % 4]
        out[f"b{i:03d}.json"] = as_text(bundle(i, gender, i % 3), indent=2 if i % 2 else None)
    return out


def test_stream_equals_batch_across_restart(spark):
    root = tempfile.mkdtemp(prefix="carespark-stream-", dir="/tmp")
    src = os.path.join(root, "source")
    first = docs(0, 6)
    first["broken.json"] = '{"resourceType": "Bundle", "entry": ['
    first["noentry.json"] = '{"resourceType": "Bundle"}'
    write_files(src, first)
    out = jobs.run_conditions_append(jobs.bundle_file_stream(spark, src, 2), root)
    assert out.count() == sum(i % 3 for i in range(6))
    more = docs(6, 10)
    more["resent.json"] = first["b004.json"]
    write_files(src, more)
    out = jobs.run_conditions_append(jobs.bundle_file_stream(spark, src, 2), root)
    expected = sum(i % 3 for i in range(10)) + 4 % 3
    assert out.count() == expected
    assert out.where(~F.col("subject").startswith("Patient/p")).count() == 0
    again = jobs.run_conditions_append(jobs.bundle_file_stream(spark, src, 2), root)
    assert again.count() == expected
    quarantined = spark.read.parquet(os.path.join(root, "quarantine"))
    assert [r.path.split("/")[-1] for r in quarantined.collect()] == ["broken.json"]

    batch = spark.read.text(src, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"), "value"
    )
    counts = jobs.run_running_aggregate(jobs.gender_counts(jobs.bundle_file_stream(spark, src, 3)),
                                        "stream_test_counts.genders", root)
    want = {(r.gender, r["count"]) for r in jobs.gender_counts(batch).collect()}
    assert {(r.gender, r["count"]) for r in counts.collect()} == want


def test_bundle_decoding_keeps_digits_and_links(spark):
    text = as_text(bundle(1, "female", 2))
    df = spark.createDataFrame([("b.json", text)], "path string, value string")
    entries = bd.bundle_entries(df, keep=["path"])
    obs = bd.observations(entries, ["path"]).first()
    assert str(obs.value) == "12345678901234567.123456"
    conds = bd.conditions(entries, ["path"]).collect()
    assert {c.subject for c in conds} == {"Patient/p1"}


def test_unique_documents_across_restart(spark):
    root = tempfile.mkdtemp(prefix="carespark-stream-", dir="/tmp")
    src = os.path.join(root, "source")
    first = docs(0, 4)
    first["broken.json"] = "{"
    write_files(src, first)
    def stream():
        return jobs.bundle_file_stream(spark, src, 2)

    out = jobs.run_unique_bundles(stream, "stream_test_unique.bundles", root).first()
    assert (out.files, out.distinct_documents, out.unparseable) == (5, 5, 1)
    write_files(src, {"copy.json": first["b001.json"], "b009.json": docs(9, 10)["b009.json"]})
    out = jobs.run_unique_bundles(stream, "stream_test_unique.bundles", root).first()
    assert (out.files, out.distinct_documents, out.unparseable) == (7, 6, 1)


def test_risk_rows_take_flags_from_the_right_resources(spark):
    made_up = {"resourceType": "Bundle", "entry": [
        {"fullUrl": "urn:uuid:p1", "resource": {"resourceType": "Patient", "id": "p1",
                                              "address": [{"postalCode": "02139", "country": "US"}]}},
        {"resource": {"resourceType": "Condition", "id": "c1", "subject": {"reference": "urn:uuid:p1"},
                      "code": {"coding": [{"system": "urn:test", "code": "x"}, {"system": SNOMED, "code": "child-hd"}]}}},
        {"resource": {"resourceType": "Observation", "id": "o1", "subject": {"reference": "Patient/p1"},
                      "code": {"coding": [{"system": SNOMED, "code": "709044004"}]},
                      "valueQuantity": {"value": 40, "code": "kg/m2"}}},
    ]}
    docs = spark.createDataFrame([("b.json", None, json.dumps(made_up))], "path string, modified timestamp, value string")
    edges = spark.createDataFrame([(SNOMED, "child-hd", "56265001", None)],
                                  "system string, child string, parent string, child_display string")
    members = spark.createDataFrame([("https://terminology.example.org/fhir/ValueSet/covid-19-vaccines", "urn:test", "v")],
                                    "url string, system string, code string")
    units = spark.createDataFrame([("kg/m2", "g/m2", Decimal("1000"))], "code string, canonical_code string, factor decimal(19,9)")
    view = jobs.risk_view_from_state(jobs.incremental_risk_view(jobs.risk_flag_rows(docs, edges, members, units)))
    assert [tuple(r) for r in view.collect()] == [("p1", None, None, "02139", True, False, False, False)]
