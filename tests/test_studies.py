"""Groups of any size, record Bundles, form checks and view refreshes on small made-up resources."""

from __future__ import annotations

import json
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carespark.operators.ordering import numbered_within, with_latest
from carespark.plans import records
from carespark.plans.ingest import run_schema
from carespark.plans.questionnaires import form_problems
from carespark.plans.records import LINKED_TYPES, record_bundles
from carespark.plans.studies import matched_pairs, released
from carespark.plans.view_refresh import risk_view_refresh
from tests.conftest import data_dir
from tests.helpers import resources

VIEW = "id string, gender string, birthDate string, postalCode string, hasHD boolean, hasCKD boolean, hasBMIOver30 boolean, isCovidVaccinated boolean"


@pytest.fixture
def small_partitions(spark):
    """Keep small partitions apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_large_groups_are_numbered_and_searched_across_partitions(spark, small_partitions):
    rng = random.Random(3)
    rows = [("big", k, k if rng.random() < 0.003 else None) for k in range(5000)] + [(f"g{k % 40}", k, k if k % 3 else None) for k in range(400)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "g string, at int, value int")
    numbers = {(r.g, r.at): r.number for r in numbered_within(frame, ["g"], ["at"]).collect()}
    latest = {(r.g, r.at): r.latest for r in with_latest(frame, ["g"], ["at"], "value", "latest").collect()}
    seen, last = Counter(), {}
    for g, at, value in sorted(rows):
        seen[g] += 1
        last[g] = value if value is not None else last.get(g)
        assert numbers[g, at] == seen[g] and latest[g, at] == last[g]


def test_pairs_use_up_the_smaller_side_and_nobody_twice(spark):
    rng = random.Random(5)
    rows = [(f"p{k:04}", rng.choice(["f", "m", None]), rng.choice(["1980", "1980-02", "1981-01-01", None]), None, k % 2 == 0, False, False, rng.random() < 0.3) for k in range(600)]
    pairs = matched_pairs(spark.createDataFrame(rows, VIEW)).collect()
    by_id = {r[0]: r for r in rows}
    alike = lambda r: (r[1], r[2][:4], r[4])
    sides = Counter((alike(r), r[7]) for r in rows if r[1] and r[2])
    assert Counter(alike(by_id[p.case_id]) for p in pairs) == Counter({g: min(sides[g, True], sides[g, False]) for g, _ in sides})
    assert all(alike(by_id[p.case_id]) == alike(by_id[p.control_id]) and by_id[p.case_id][7] and not by_id[p.control_id][7] for p in pairs)
    used = [i for p in pairs for i in (p.case_id, p.control_id)]
    assert len(used) == len(set(used))


def test_released_rows_hide_in_a_crowd(spark):
    rows = [("a", "f", "1980-01-01", "12345", True, False, False, False)] * 12_000  # more than one block of copies
    rows += [("b", "f", f"199{k}", f"9{k}1", False, False, False, True) for k in range(10)] + [("c", "f", "1999", None, False, False, False, False)]
    rows += [("d", "m", "1950", "1", False, False, False, False)] * 10
    got = Counter(tuple(r) for r in released(spark.createDataFrame(rows, VIEW)).collect())
    assert got == Counter({("f", "1980", "123", True, False, False, False): 12_000, ("f", "199", None, False, False, False, True): 10, ("f", "199", None, False, False, False, False): 1})


def test_records_are_divided_into_pages_that_keep_every_digit(spark):
    patients = resources(spark, "Patient", [{"id": "p", "gender": "f"}, {"id": "alone"}])
    value = "12345678901234567890.000001"
    observations = resources(spark, "Observation", [{"id": f"o{k}", "subject": {"reference": "urn/Patient/p/_history/2"}} for k in range(6)]).withColumn(
        "valueQuantity", F.when(F.col("id") == "o3", F.named_struct(F.lit("value"), F.lit(Decimal(value)).cast("decimal(32,6)"))))
    linked = {t: resources(spark, t, []) for t in LINKED_TYPES} | {"Observation": observations, "Condition": resources(spark, "Condition", [
        {"id": "c", "subject": {"reference": " Patient/p"}, "clinicalStatus": 'say "x"'}, {"id": "lost", "subject": {"reference": "Patient/none"}}, {"id": "free"}])}
    pages = {(r.patient_id, r.page): r for r in record_bundles(patients, linked, page_size=3).collect()}
    assert {k: r.resources for k, r in pages.items()} == {("p", 1): 3, ("p", 2): 3, ("p", 3): 2, ("alone", 1): 1}
    entries = [e["resource"] for n in (1, 2, 3) for e in json.loads(pages["p", n].value, parse_float=Decimal)["entry"]]
    assert [e["id"] for e in entries] == ["p", "c", "o0", "o1", "o2", "o3", "o4", "o5"]
    assert entries[0] == {"resourceType": "Patient", "id": "p", "gender": "f"} and entries[1]["clinicalStatus"] == 'say "x"'
    assert entries[5]["valueQuantity"] == {"value": Decimal(value)}


def test_only_records_of_several_pages_are_numbered(spark, monkeypatch):
    numbered = []
    monkeypatch.setattr(records, "numbered_within", lambda rows, *a: numbered.append(rows) or numbered_within(rows, *a))
    patients = resources(spark, "Patient", [{"id": "long"}, {"id": "full"}, {"id": "alone"}])
    conditions = resources(spark, "Condition", [{"id": f"{p}{k}", "subject": {"reference": f"Patient/{p}"}} for p, n in (("long", 3), ("full", 2)) for k in range(n)])
    linked = {t: resources(spark, t, []) for t in LINKED_TYPES} | {"Condition": conditions}
    got = {(r.patient_id, r.page): r.resources for r in record_bundles(patients, linked, page_size=3).collect()}
    assert got == {("long", 1): 3, ("long", 2): 1, ("full", 1): 3, ("alone", 1): 1}
    assert {r.patient_id for rows in numbered for r in rows.collect()} == {"long"}


def test_answers_are_checked_against_their_form(spark):
    forms = resources(spark, "Questionnaire", [
        {"id": "1", "url": "u", "item": [{"linkId": "a", "type": "group", "item": [{"linkId": "b", "type": "boolean"}, {"linkId": "c", "type": "date"}]}]},
        {"id": "2", "url": "u", "item": [{"linkId": "b", "type": "decimal"}, {"linkId": "d"}]}, {"id": "3", "url": "empty"}, {"id": "4"}])
    text, number = {"valueString": "x"}, {"valueDecimal": 1}
    answers = resources(spark, "QuestionnaireResponse", [
        {"id": "good", "questionnaire": "u", "item": [{"linkId": "a", "item": [{"linkId": "b", "answer": [number, {"valueBoolean": True}]}]}, {"linkId": "c", "answer": [text]}]},
        {"id": "bad", "questionnaire": "u", "item": [{"linkId": "b", "answer": [number, text]}, {"linkId": "b", "answer": [text]}, {"linkId": "a", "answer": [text]}, {"linkId": "A"}, {"answer": [text]}]},
        {"id": "bare", "questionnaire": "empty", "item": [{"linkId": "a"}]}, {"id": "none", "item": [{"linkId": "a"}]}, {"id": "lost", "questionnaire": "U"}])
    assert Counter(tuple(r) for r in form_problems(answers, forms).collect()) == Counter([
        ("bad", "b", "wrong type"), ("bad", "a", "wrong type"), ("bad", "A", "unknown question"), ("bad", None, "unknown question"),
        ("bare", "a", "unknown question"), ("none", None, "unknown form"), ("lost", None, "unknown form")])


def test_the_same_export_changes_the_view_once(spark):
    schemas = run_schema("refresh_fhir"), run_schema("refresh_sql")
    assert risk_view_refresh(spark, data_dir("sf0.001"), *schemas).count() > 0
    assert risk_view_refresh(spark, data_dir("sf0.001"), *schemas).count() == 0
