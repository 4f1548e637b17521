"""Building typed resource frames from JSON in tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from carespark.sources.ndjson import decode

SNOMED = "http://snomed.info/sct"
LOINC = "http://loinc.org"
TEST_SYSTEM = "urn:test"


def resources(spark: SparkSession, resource_type: str, docs: list[dict]) -> DataFrame:
    """Typed rows of one resource type from JSON documents."""
    lines = spark.createDataFrame([(json.dumps(d),) for d in docs] or [("{}",)], "value string")
    out = decode(lines, resource_type)
    return out if docs else out.limit(0)


def coding(system: str, code: str) -> dict:
    return {"system": system, "code": code}


def edges(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "system string, child string, parent string, child_display string")
