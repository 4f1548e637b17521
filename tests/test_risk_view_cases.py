"""Worked patient cases for the risk view, its SQL twin and the scores.

All patients, codes and values below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carespark.plans.risk import (
    COVID_VACCINES,
    build_risk_view,
    build_risk_view_raw,
    score,
    unvaccinated_with_postal_code,
)
from tests.helpers import LOINC, SNOMED, TEST_SYSTEM, coding, edges, resources


@pytest.fixture(scope="module")
def inputs(spark):
    pts = [
        {"id": "p1", "gender": "female", "address": [{"postalCode": "02139", "country": "US"}]},
        {"id": "p2", "address": [{"country": "US"}, {"postalCode": "10001", "country": "US"}]},
        {"id": "p3", "address": [{"postalCode": "4000", "country": "AU"}, {"postalCode": "94105", "country": "US"}]},
        {"id": "p4", "address": []},
        {"id": "p5", "address": [{"postalCode": "02140", "country": "US"}]},
        {"id": "p6", "address": [{"country": "US"}]},
    ]

    def cond(i, ref, codes):
        return {"id": i, "subject": {"reference": ref}, "code": {"coding": codes} if codes is not None else None}

    conds = [
        cond("c1", "Patient/p1", [coding(SNOMED, "T-HD-2")]),
        cond("c2", "Patient/p1/_history/2", [coding(SNOMED, "T-HD-2")]),
        cond("c3", "https://example.net/fhir/Patient/p2", [coding(SNOMED, "T-BOTH")]),
        cond("c4", "Patient/p5", [coding(TEST_SYSTEM, "56265001")]),
        cond("c5", "Patient/p6", None),
        cond("c6", "Patient/p9", [coding(SNOMED, "56265001")]),
    ]

    def obs(i, ref, system, code, value, unit):
        q = {"value": value, "code": unit} if value is not None else None
        return {"id": i, "subject": {"reference": ref}, "code": {"coding": [coding(system, code)]}, "valueQuantity": q}

    observations = [
        obs("o1", "Patient/p1", LOINC, "39156-5", 31, "kg/m2"),
        obs("o2", "Patient/p2", LOINC, "39156-5", 30, "kg/m2"),
        obs("o3", "Patient/p5", LOINC, "39156-5", 25000, "g/m2"),
        obs("o4", "Patient/p6", LOINC, "39156-5", 22, "kg/m2"),
        obs("o5", "Patient/p6", TEST_SYSTEM, "T-WEIGHT", 90, "kg"),
        obs("o6", "Patient/p6", LOINC, "39156-5", 10**13, "kg/m2"),
        obs("o7", "Patient/p6", LOINC, "39156-5", 40, "mg/dL"),
    ]
    imms = [
        {"id": "i1", "patient": {"reference": "Patient/p2"}, "vaccineCode": {"coding": [coding(TEST_SYSTEM, "T-FLU")]}},
        {"id": "i2", "patient": {"reference": "Patient/p3"}, "vaccineCode": {"coding": [coding(TEST_SYSTEM, "T-VAX-1")]}},
        {"id": "i3", "patient": {"reference": "Patient/p5"},
         "vaccineCode": {"coding": [coding(TEST_SYSTEM, "T-FLU"), coding(TEST_SYSTEM, "T-VAX-2")]}},
        {"id": "i4", "patient": {"reference": "Patient/p4"}, "vaccineCode": {"coding": []}},
    ]
    hierarchy = edges(spark, [
        (SNOMED, "T-HD-1", "56265001", None), (SNOMED, "T-HD-2", "T-HD-1", None),
        (SNOMED, "T-CKD-1", "709044004", None), (SNOMED, "T-BOTH", "T-HD-1", None),
        (SNOMED, "T-BOTH", "709044004", None), (SNOMED, "T-HD-2", "T-HD-1", None),
    ])
    members = spark.createDataFrame(
        [(COVID_VACCINES, TEST_SYSTEM, "T-VAX-1", None), (COVID_VACCINES, TEST_SYSTEM, "T-VAX-2", None),
         (COVID_VACCINES, TEST_SYSTEM, "T-VAX-2", None)],
        "url string, system string, code string, display string",
    )
    units = spark.createDataFrame(
        [("kg/m2", "g/m2", Decimal("1000")), ("g/m2", "g/m2", Decimal("1")), ("kg", "g", Decimal("1000")),
         ("g", "g", Decimal("1"))],
        "code string, canonical_code string, factor decimal(19,9)",
    )
    return dict(
        patients=resources(spark, "Patient", pts), conditions=resources(spark, "Condition", conds),
        observations=resources(spark, "Observation", observations),
        immunizations=resources(spark, "Immunization", imms), concept_edges=hierarchy,
        valueset_members=members, unit_factors=units,
    )


def flags(df):
    return {
        r.id: (r.postalCode, r.hasHD, r.hasCKD, r.hasBMIOver30, r.isCovidVaccinated) for r in df.collect()
    }


def test_us_view(inputs):
    assert flags(build_risk_view(**inputs)) == {
        "p1": ("02139", True, False, True, False),
        "p2": ("10001", True, True, False, False),
        "p5": ("02140", False, False, False, True),
        "p6": (None, False, False, False, False),
    }


def test_sql_twin(inputs):
    t = dict(inputs)
    t.pop("unit_factors")
    assert flags(build_risk_view_raw(**t)) == {
        "p1": ("02139", True, False, True, False),
        "p2": (None, True, True, False, False),
        "p3": ("4000", False, False, False, True),
        "p4": (None, False, False, False, False),
        "p5": ("02140", False, False, True, True),
        "p6": (None, False, False, True, False),
    }


def test_scores_and_areas(inputs):
    scored = score(unvaccinated_with_postal_code(build_risk_view(**inputs)))
    assert sorted((r.postalCode, r.risk_score) for r in scored.collect()) == [("02139", 3), ("10001", 5)]
    areas = scored.groupBy(F.substring("postalCode", 1, 3).alias("a"), "risk_score").count()
    assert sorted(tuple(r) for r in areas.collect()) == [("021", 3, 1), ("100", 5, 1)]


def test_flags_never_change_patient_count(inputs):
    view = build_risk_view(**inputs)
    assert view.count() == view.select("id").distinct().count() == 4
