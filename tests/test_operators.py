"""Edge cases of the building blocks, on rows made up for each test."""

from __future__ import annotations

import itertools
import tempfile
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carespark.functions.collections import first_present, traverse
from carespark.functions.references import patient_key
from carespark.functions.terminology import member_of, subsumed_by
from carespark.operators.quantities import canonicalize
from carespark.operators.terminology import Concept, at_or_above, at_or_below, concept_closure, levels_from_roots
from carespark.plans.questionnaires import outline
from carespark.sources.ndjson import REASON_EMPTY, REASON_MALFORMED, REASON_NO_ID, REASON_NOT_OBJECT, classify, parse_instant
from tests.helpers import SNOMED, coding, edges, resources


def brute_closure(pairs):
    nodes = {n for p in pairs for n in p}
    reach = {(c, p) for c, p in pairs}
    changed = True
    while changed:
        changed = False
        for (a, b), (c, d) in itertools.product(list(reach), list(reach)):
            if b == c and (a, d) not in reach:
                reach.add((a, d))
                changed = True
    return {(anc, desc) for desc, anc in reach} | {(n, n) for n in nodes}


def test_closure_with_cycle_and_diamond(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "e"), ("d", "f"), ("e", "g"), ("f", "g"), ("g", "a")]
    e = edges(spark, [(SNOMED, c, p, None) for c, p in pairs] + [("urn:other", "a", "z", None)])
    got = {(r.ancestor, r.descendant) for r in concept_closure(e).where(F.col("system") == SNOMED).collect()}
    assert got == brute_closure(pairs)
    other = {(r.ancestor, r.descendant) for r in concept_closure(e).where(F.col("system") == "urn:other").collect()}
    assert other == {("z", "a"), ("a", "a"), ("z", "z")}


def test_targeted_search_matches_closure(spark):
    pairs = [("x1", "root"), ("x2", "x1"), ("x3", "x2"), ("y", "root"), ("x3", "y"), ("c1", "c2"), ("c2", "c1")]
    e = edges(spark, [(SNOMED, c, p, None) for c, p in pairs])
    below, _ = at_or_below(e, [Concept(SNOMED, "x1", "X"), Concept(SNOMED, "c1", "C"), Concept(SNOMED, "lone", "L")])
    got = {(r.label, r.code) for r in below.collect()}
    assert got == {("X", "x1"), ("X", "x2"), ("X", "x3"), ("C", "c1"), ("C", "c2"), ("L", "lone")}
    above, _ = at_or_above(e, [Concept(SNOMED, "x3", "U")])
    assert {r.code for r in above.collect()} == {"x3", "x2", "x1", "y", "root"}


def test_depth_is_least_distance_and_null_on_pure_cycles(spark):
    pairs = [("b", "a"), ("c", "b"), ("c", "a"), ("k", "l"), ("l", "k")]
    e = edges(spark, [(SNOMED, c, p, None) for c, p in pairs])
    got = {r.code: r.depth for r in levels_from_roots(e).collect()}
    assert got == {"a": 0, "b": 1, "c": 1}


def test_column_terminology_predicates(spark):
    e = edges(spark, [(SNOMED, "T-HD-1", "56265001", None)])
    members = spark.createDataFrame([("urn:vs", "urn:test", "V1")], "url string, system string, code string")
    rows = resources(spark, "Condition", [
        {"id": "1", "code": {"coding": [coding(SNOMED, "T-HD-1")]}},
        {"id": "2", "code": {"coding": [coding("urn:test", "56265001"), coding("urn:test", "V1")]}},
        {"id": "3", "code": {"coding": []}},
        {"id": "4"},
    ])
    out = rows.select(
        "id",
        subsumed_by(F.col("code.coding"), e, Concept(SNOMED, "56265001", "HD")).alias("hd"),
        member_of(F.col("code.coding"), members, "urn:vs").alias("vs"),
    )
    assert {r.id: (r.hd, r.vs) for r in out.collect()} == {
        "1": (True, False), "2": (False, True), "3": (False, False), "4": (False, False)
    }
    missing = rows.select(member_of(F.col("code.coding"), members, "urn:missing").alias("vs"))
    assert [r.vs for r in missing.collect()] == [False] * 4


def test_patient_key(spark):
    refs = {
        "Patient/p1": "p1", " Patient/p1 ": "p1", "Patient/p1/_history/3": "p1",
        "https://x.example/fhir/Patient/p1": "p1", "https://x.example/fhir/Patient/p1/_history/2": "p1",
        "Group/g1": None, "Patient/": None, "XPatient/p1": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in refs], "ref string")
    got = {r.ref: r.k for r in df.select("ref", patient_key(F.col("ref")).alias("k")).collect()}
    assert got == refs


def test_collections(spark):
    df = spark.createDataFrame([([None, "a", "b"], [["x"], None, ["y", "z"]]), ([], None)], "a array<string>, b array<array<string>>")
    out = df.select(first_present("a").alias("f"), traverse(F.col("b")).alias("t")).collect()
    assert [(r.f, r.t) for r in out] == [("a", ["x", "y", "z"]), (None, None)]


def test_canonical_quantities_are_exact(spark):
    units = spark.createDataFrame(
        [("kg/m2", "g/m2", Decimal("1000")), ("[lb_av]", "g", Decimal("453.59237"))],
        "code string, canonical_code string, factor decimal(19,9)",
    )
    df = spark.createDataFrame(
        [("1", Decimal("0.000001"), "kg/m2"), ("2", Decimal("2.123457"), "[lb_av]"),
         ("3", Decimal("1000000000000"), "kg/m2"), ("4", Decimal("5"), "KG/M2"), ("5", None, "kg/m2")],
        "id string, value decimal(32,6), code string",
    ).select("id", F.struct("value", "code").alias("q"))
    got = {r.id: (r.canonical_code, r.canonical_value) for r in canonicalize(df, "q", units).collect()}
    assert got["1"] == ("g/m2", Decimal("0.001"))
    assert got["2"] == ("g", Decimal("2.123457") * Decimal("453.59237"))
    assert got["3"] == (None, None) and got["4"] == (None, None) and got["5"] == (None, None)


def test_outline_levels(spark):
    def chain(depth, prefix="1"):
        item = {"linkId": f"{prefix}.{depth}"}
        for level in range(depth - 1, -1, -1):
            item = {"linkId": f"{prefix}.{level}", "item": [item]}
        return [item]

    qs = resources(spark, "Questionnaire", [
        {"id": "empty"}, {"id": "none", "item": []},
        {"id": "deep", "item": chain(6) + [{"linkId": "2", "item": []}]},
    ])
    rows = sorted(
        tuple(r) for r in outline(qs).collect()
    )
    assert ("empty", None, None, None, None, None, None) in rows
    assert ("none", None, None, None, None, None, None) in rows
    assert ("deep", "1.0", "1.1", "1.2", "1.3", "1.4", "1.5") in rows
    assert ("deep", "2", None, None, None, None, None) in rows
    assert len(rows) == 4


def test_line_classification(spark):
    lines = [
        ("f/Patient.0000.ndjson", 0, json.dumps({"resourceType": "Patient", "id": "x"})),
        ("f/Patient.0000.ndjson", 1, ""),
        ("f/Patient.0000.ndjson", 2, "   "),
        ("f/Patient.0000.ndjson", 3, '{"resourceType": "Patient", "id": "tr'),
        ("f/Patient.0000.ndjson", 4, '[{"id": "x"}]'),
        ("f/Patient.0000.ndjson", 5, '{"id": 12}'),
        ("f/Patient.0000.ndjson", 6, '{"id": ""}'),
        ("f/QuestionnaireResponse.0001.ndjson", 0, '{"id": "r", "extra": {"x": 1}}'),
    ]
    df = spark.createDataFrame(lines, "file string, line_no bigint, value string")
    got = {(r.file.split("/")[-1], r.line_no): (r.resource_type, r.id, r.reason) for r in classify(df).collect()}
    assert got[("Patient.0000.ndjson", 0)] == ("Patient", "x", None)
    assert got[("Patient.0000.ndjson", 1)][2] == REASON_EMPTY
    assert got[("Patient.0000.ndjson", 2)][2] == REASON_EMPTY
    assert got[("Patient.0000.ndjson", 3)][2] == REASON_MALFORMED
    assert got[("Patient.0000.ndjson", 4)][2] == REASON_NOT_OBJECT
    assert got[("Patient.0000.ndjson", 5)][2] == REASON_NO_ID
    assert got[("Patient.0000.ndjson", 6)][2] == REASON_NO_ID
    assert got[("QuestionnaireResponse.0001.ndjson", 0)] == ("QuestionnaireResponse", "r", None)


def test_instants(spark):
    df = spark.createDataFrame(
        [("2024-06-01T00:00:00Z",), ("2024-06-01T02:00:00+02:00",), ("2024-06-01T00:00:00",), ("2024-06-01",), ("bad",)],
        "s string",
    )
    got = [r.t for r in df.select(parse_instant(F.col("s")).cast("long").alias("t")).collect()]
    assert got[0] == got[1] == got[2] == got[3] and got[4] is None


def test_expansion_follows_rewritten_edges(spark):
    folder = tempfile.mkdtemp(prefix="carespark-edges-", dir="/tmp") + "/edges"
    edges(spark, [(SNOMED, "a", "top", None)]).write.parquet(folder)
    first, _ = at_or_below(spark.read.parquet(folder), [Concept(SNOMED, "top", "T")])
    assert {r.code for r in first.collect()} == {"top", "a"}
    edges(spark, [(SNOMED, "a", "top", None), (SNOMED, "b", "a", None)]).write.mode("overwrite").parquet(folder)
    second, _ = at_or_below(spark.read.parquet(folder), [Concept(SNOMED, "top", "T")])
    assert {r.code for r in second.collect()} == {"top", "a", "b"}


def test_depth_overflow_counts_deep_items(spark):
    from carespark.plans.questionnaires import depth_overflow

    def chain(depth):
        item = {"linkId": f"1.{depth}"}
        for level in range(depth - 1, -1, -1):
            item = {"linkId": f"1.{level}", "item": [item, {"linkId": f"x.{level}"}] if level == 5 else [item]}
        return [item]

    qs = resources(spark, "Questionnaire", [{"id": "deep", "item": chain(6)}, {"id": "shallow", "item": chain(3)}, {"id": "none"}])
    got = [tuple(r) for r in depth_overflow(qs).collect()]
    assert got == [("deep", 2, 6)]
    assert [tuple(r) for r in depth_overflow(qs, max_level=4).orderBy("id").collect()] == [("deep", 3, 6)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pivot_route_equals_in_row_answers(spark, folder):
    from carespark.operators.questionnaires import pivot_first_answers
    from carespark.plans.questionnaires import STANDARD_ANSWERS, standard_answers
    from carespark.sources.tables import read_table
    from tests.conftest import data_dir

    r = read_table(spark, data_dir(folder), "responses")
    got = sorted(tuple(x) for x in pivot_first_answers(r, STANDARD_ANSWERS).collect())
    want = sorted(tuple(x) for x in standard_answers(r).collect())
    assert got == want
