"""Bring the saved risk view up to date after an export, and tell whose row changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.plans.ingest import COVID_VIEW_ETL_SQL, EXPORT_TYPES, MERGED_TYPES, load_export, read_terminology, run_schema, save_risk_view
from carespark.plans.risk import US_RISK_VIEW_SQL, VIEW_COLUMNS, build_risk_view, score
from carespark.schemas import RESOURCE_TABLES
from carespark.session import fresh_dir
from carespark.sources.catalog import ensure_schema, replace_table, table_exists, table_location
from carespark.sources.tables import read_table


def view_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Patients whose row in a risk view was added, removed or changed, with scores and vaccination on both sides."""
    rows = lambda view, name: score(view).select("id", F.struct(*VIEW_COLUMNS[1:], "risk_score").alias(name))
    both = rows(before, "old").join(rows(after, "new"), "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        "id", change.alias("change"), F.col("old.risk_score").alias("old_score"), F.col("new.risk_score").alias("new_score"),
        F.col("old.isCovidVaccinated").alias("old_vaccinated"), F.col("new.isCovidVaccinated").alias("new_vaccinated"),
    )


def refresh_risk_view(
    spark: SparkSession, manifests: DataFrame, lines: DataFrame, base: dict[str, DataFrame], terminology: dict[str, DataFrame], fhir_schema: str, view_schema: str, lake_root: str
) -> DataFrame:
    """Merge an export into the tables of ``fhir_schema``, save the view anew and return its changes.

    The first run saves the view of the ``base`` tables before it merges.  The
    version that is replaced stays in place, so the changes are read from the
    two saved versions.  Loading the same export again changes nothing.
    """
    name = f"{view_schema}.covid19_view"
    ensure_schema(spark, view_schema, lake_root)
    if not table_exists(spark, name):
        replace_table(build_risk_view(*[base[t] for t in EXPORT_TYPES], **terminology), name, lake_root)
    before = spark.read.parquet(table_location(spark, name))
    load_export(spark, manifests, lines, base, fhir_schema, lake_root)
    save_risk_view(spark, fhir_schema, view_schema, terminology, lake_root)
    return view_changes(before, spark.read.parquet(table_location(spark, name)))


def risk_view_refresh(spark: SparkSession, data_dir: str, fhir_schema: str | None = None, view_schema: str | None = None) -> DataFrame:
    """Patients whose row of the saved risk view changes when the export is merged, with old and new scores.

    Without schema names the run writes to schemas of its own.
    """
    base = {t: read_table(spark, data_dir, RESOURCE_TABLES[t]) for t in MERGED_TYPES}
    manifests, lines = (read_table(spark, data_dir, n) for n in ("export_manifests", "ndjson_lines"))
    return refresh_risk_view(
        spark, manifests, lines, base, read_terminology(spark, data_dir),
        fhir_schema or run_schema("carespark_fhir"), view_schema or run_schema("carespark_sql"), fresh_dir(spark, "lake"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_SCORED = "*, hasBMIOver30::INT + 3 * hasCKD::INT + 2 * hasHD::INT AS score"

RISK_VIEW_REFRESH_SQL = f"""WITH b AS (SELECT {_SCORED} FROM ({US_RISK_VIEW_SQL}) v), a AS (SELECT {_SCORED} FROM ({COVID_VIEW_ETL_SQL}) v)
SELECT id, CASE WHEN b.score IS NULL THEN 'added' WHEN a.score IS NULL THEN 'removed' ELSE 'changed' END,
       b.score, a.score, b.isCovidVaccinated, a.isCovidVaccinated
FROM b FULL JOIN a USING (id)
WHERE (b.gender, b.birthDate, b.postalCode, b.hasHD, b.hasCKD, b.hasBMIOver30, b.isCovidVaccinated)
  IS DISTINCT FROM (a.gender, a.birthDate, a.postalCode, a.hasHD, a.hasCKD, a.hasBMIOver30, a.isCovidVaccinated)
  OR a.score IS NULL OR b.score IS NULL"""
