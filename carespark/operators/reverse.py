"""Reverse resolution: give each patient what its children say about it.

Children (conditions, observations, immunizations, responses) point at their
patient through a reference string.  Per-patient facts are computed by
turning matching child rows into (patient_id, flags...) and aggregating them
per patient *before* any join: the aggregate is partial on the map side, so a
patient holding a large share of all rows is collapsed to one row per task
before the shuffle, and the patient table is then joined with at most one row
per patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.references import patient_key
from carespark.operators.joins import small_side


def with_patient_key(df: DataFrame, reference: Column, name: str = "patient_id") -> DataFrame:
    """Add the patient id named by ``reference`` (NULL when none)."""
    return df.withColumn(name, patient_key(reference))


def flags_by_patient(rows: DataFrame, flags: list[str], key: str = "patient_id") -> DataFrame:
    """OR each boolean flag over the rows of a patient; one row per patient."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.bool_or(F.col(f)).alias(f) for f in flags]
    )


def attach_flags(parents: DataFrame, flags: DataFrame, flag_names: list[str], key: str = "patient_id") -> DataFrame:
    """Left-join per-patient flags to parents; absent flags become false."""
    joined = parents.join(flags, parents["id"] == flags[key], "left").drop(key)
    return joined.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in flag_names})


def known_patient_rows(children: DataFrame, patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """Rows whose patient key names a patients id (semi-join).

    Callers aggregate per patient first, so each side carries at most one
    row per patient and a patient with a large share of the child rows does
    not gather them in one task.
    """
    ids = patients.select(F.col("id").alias("_pid"))
    return children.join(ids, children[key] == ids._pid, "left_semi")


def rows_of_known_patients(children: DataFrame, patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """Child rows whose patient key names a patients id, without moving the rows of a known patient.

    The keys that name no patient are found among the distinct keys and then
    taken out, map-side while a check finds them few.
    """
    keys = children.where(F.col(key).isNotNull()).select(key).distinct()
    unknown = keys.join(patients.select(F.col("id").alias(key)), key, "left_anti")
    return children.where(F.col(key).isNotNull()).join(small_side(unknown), key, "left_anti")
