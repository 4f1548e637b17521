"""Bundle documents decoded in batch: Conditions and exact Observation values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.sources import bundles as bd
from carespark.sources.ndjson import parse_instant
from carespark.sources.tables import read_table


def bundle_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition entries of every Bundle, links resolved to patients."""
    docs = read_table(spark, data_dir, "bundle_files").select("path", "value")
    return bd.conditions(bd.bundle_entries(docs, keep=["path"]), ["path"])


def bundle_observation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation entries of every Bundle with values kept to the last digit."""
    docs = read_table(spark, data_dir, "bundle_files").select("path", "value")
    return bd.observations(bd.bundle_entries(docs, keep=["path"]), ["path"]).drop("coding")


def late_bundle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle files stamped earlier than the newest resource they carry.

    A file's ``modified`` time (no zone, read as UTC) is compared with the
    latest ``meta.lastUpdated`` instant among its entries' resources.  Such
    files arrive late: a stream ordered by file time sees them after newer
    content.  One row per late file: path, modified, latest_update (the
    instant as written), lag_seconds.
    """
    return late_files(read_table(spark, data_dir, "bundle_files").select("path", "modified", "value"))


def late_files(docs: DataFrame) -> DataFrame:
    """Late files among (path, modified, value) Bundle documents; see :func:`late_bundle_files`."""
    entries = bd.bundle_entries(docs, keep=["path", "modified"])
    stamped = entries.select(
        "path", "modified",
        F.try_variant_get(F.col("resource"), "$.meta.lastUpdated", "string").alias("updated"),
    ).withColumn("instant", parse_instant(F.col("updated"))).where(F.col("instant").isNotNull())
    latest = stamped.groupBy("path", "modified").agg(F.max_by("updated", "instant").alias("latest_update"),
                                                    F.max("instant").alias("_latest"))
    file_time = parse_instant(F.date_format("modified", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    lag = (F.unix_micros("_latest") - F.unix_micros(file_time)) / F.lit(1_000_000)
    return latest.withColumn("lag_seconds", lag.cast("double")).where(F.col("lag_seconds") > 0).select(
        "path", "modified", "latest_update", "lag_seconds"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_ENTRIES_SQL = """docs AS (
  SELECT path, value, json_extract(value, '$.entry[*]') AS entries FROM bundle_files
  WHERE json_valid(value) AND json_type(value, '$.entry') = 'ARRAY'),
links AS (
  SELECT path, [{'u': json_extract_string(x, '$.fullUrl'),
                 't': 'Patient/' || json_extract_string(x, '$.resource.id')}
                FOR x IN entries
                IF json_extract_string(x, '$.resource.resourceType') = 'Patient'
                   AND json_extract_string(x, '$.fullUrl') IS NOT NULL
                   AND json_extract_string(x, '$.resource.id') IS NOT NULL] AS pl,
         unnest(entries) AS e
  FROM docs)"""


def _subject(ref: str) -> str:
    return f"coalesce(list_filter(pl, lambda l: l.u = {ref})[1].t, {ref})"


BUNDLE_ENCODE_SQL = f"""WITH {_ENTRIES_SQL}
SELECT path, json_extract_string(e, '$.resource.id') AS id,
       {_subject("json_extract_string(e, '$.resource.subject.reference')")} AS subject,
       json_extract_string(e, '$.resource.code.coding[0].system') AS code_system,
       json_extract_string(e, '$.resource.code.coding[0].code') AS code
FROM links WHERE json_extract_string(e, '$.resource.resourceType') = 'Condition'"""

LATE_BUNDLE_FILES_SQL = """WITH e AS (
  SELECT path, modified, unnest(json_extract(value, '$.entry[*]')) AS e FROM bundle_files
  WHERE json_valid(value) AND json_type(value, '$.entry') = 'ARRAY'),
s AS (
  SELECT path, modified, json_extract_string(e, '$.resource.meta.lastUpdated') AS updated,
         TRY_CAST(json_extract_string(e, '$.resource.meta.lastUpdated') AS TIMESTAMPTZ) AS instant
  FROM e),
l AS (
  SELECT path, modified, arg_max(updated, instant) AS latest_update, max(instant) AS latest
  FROM s WHERE instant IS NOT NULL GROUP BY 1, 2)
SELECT path, modified, latest_update,
       CAST((epoch_us(latest) - epoch_us(timezone('UTC', modified))) / 1000000.0 AS DOUBLE) AS lag_seconds
FROM l WHERE epoch_us(latest) > epoch_us(timezone('UTC', modified))"""
