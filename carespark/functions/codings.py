"""Coding literals and coding-array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


SNOMED = "http://snomed.info/sct"
LOINC = "http://loinc.org"


def coding(system: str | None, code: str | None, display: str | None = None) -> Column:
    """A Coding literal with the standard six fields."""
    return F.struct(
        F.lit(None).cast("string").alias("id"),
        F.lit(system).cast("string").alias("system"),
        F.lit(None).cast("string").alias("version"),
        F.lit(code).cast("string").alias("code"),
        F.lit(display).cast("string").alias("display"),
        F.lit(None).cast("boolean").alias("userSelected"),
    )


def parse_coding(token: str) -> tuple[str, str]:
    """Split the ``system|code`` spelling of a coding."""
    system, sep, code = token.rpartition("|")
    if not sep or not system or not code:
        raise ValueError(f"expected 'system|code', got {token!r}")
    return system, code


def snomed(code: str) -> Column:
    return coding(SNOMED, code)


def loinc(code: str) -> Column:
    return coding(LOINC, code)


def first_coding(concept: Column) -> Column:
    """The first Coding of a CodeableConcept, NULL when it has none."""
    return F.get(concept.getField("coding"), 0)


def coding_keys(concept: str) -> Column:
    """(system, code) of each coding of a CodeableConcept column.

    Built from the two leaf arrays so that the Parquet scan reads only
    ``coding.system`` and ``coding.code``; NULL when the concept or its
    coding list is NULL.
    """
    return F.arrays_zip(
        F.col(f"{concept}.coding.system"), F.col(f"{concept}.coding.code")
    ).cast("array<struct<system:string,code:string>>")
