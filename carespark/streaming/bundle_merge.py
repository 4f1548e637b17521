"""Streamed Bundles merged as full resources into the resource tables.

One stream parses each Bundle file once and appends its resources, typed like
the batch tables, to a Parquet folder partitioned by resource type.  The file
sink's commit log makes a restart add nothing twice.  Documents that are not one
JSON object are set aside in the same folder, with their path.

The tables are merged from everything that has streamed in so far, so that
neither the order of arrival nor a restart changes them: of the versions of a
resource, the latest instant of ``meta.lastUpdated`` wins, then a streamed one,
then the later file, the greater path and the later entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.documents import with_parsed
from carespark.plans.ingest import merge_into_tables, save_risk_view
from carespark.plans.risk import VIEW_COLUMNS, score
from carespark.session import staged
from carespark.sources import bundles as bd
from carespark.sources.ndjson import parse_instant
from carespark.streaming.jobs import run_append

STREAMED_TYPES = ["Patient", "Condition", "Observation"]
UNREADABLE = "Unreadable"


def typed_resources(bundles: DataFrame) -> DataFrame:
    """One row per resource of (path, modified, value) documents, and one per unreadable document.

    The resource stands in the column named like its type, in that type's full schema.
    """
    entries = bd.bundle_entries(bundles, keep=["path", "modified"], outer=True)
    unreadable = ~F.col("readable")
    typed = [bd.typed_resource(t).alias(t) for t in STREAMED_TYPES]
    rows = with_parsed(entries, F.struct(*typed), "_typed").select("path", "modified", "entry", "_typed.*", F.when(unreadable, F.lit(UNREADABLE)).otherwise(F.col("resource_type")).alias("resource_type"))
    return rows.where((F.col("resource_type") == UNREADABLE) | F.coalesce(*[F.col(f"{t}.id") for t in STREAMED_TYPES]).isNotNull())


def winning_versions(streamed: DataFrame, resource_type: str, current: DataFrame | None) -> DataFrame:
    """The newest streamed version of each resource, unless the table's own is newer.

    A resource with very many versions is reduced within each task first.
    What has streamed in is small beside the table.  It is saved, so that joins
    know its size and need not move the table's rows.
    """
    resource = F.col(resource_type)
    rank = F.struct(parse_instant(resource.getField("meta").getField("lastUpdated")).alias("instant"), "modified", "path", "entry")
    best = (
        streamed.where(F.col("resource_type") == resource_type)
        .groupBy(resource.getField("id").alias("id"))
        .agg(F.max(F.struct(rank.alias("rank"), resource.alias("resource"))).alias("best"))
    )
    newest = staged(best.select("id", "best.rank.instant", "best.resource"), "merge")
    if current is None:
        return newest.select("resource.*")
    touched = current.select("id", "meta.lastUpdated").join(newest.select("id"), "id", "left_semi")
    own = touched.select(F.col("id").alias("_id"), parse_instant(F.col("lastUpdated")).alias("_instant")).where("_instant is not null")
    newer = (newest.id == own._id) & (newest.instant.isNull() | (own._instant > newest.instant))
    return staged(newest.join(own, newer, "left_anti").select("resource.*"), "merge")


def merge_streamed(spark: SparkSession, streamed: DataFrame, base: dict[str, DataFrame], schema: str, lake_root: str) -> None:
    """Bring the tables of ``schema`` up to date with all streamed resources."""
    merge_into_tables(
        spark, lambda current: {t: winning_versions(streamed, t, current[t]) for t in STREAMED_TYPES}, base, schema, lake_root, STREAMED_TYPES
    )


def run_bundle_merge(
    bundles: DataFrame, base: dict[str, DataFrame], terminology: dict[str, DataFrame], fhir_schema: str, view_schema: str, root: str
) -> DataFrame:
    """The whole job: take in what has arrived, merge it, save the risk view and score the saved view.

    ``bundles`` is a stream of (path, modified, value) documents.  ``base``
    holds the tables as earlier loads left them; the immunizations, which are
    not streamed, are taken from there unless ``fhir_schema`` has them.  A
    later run with the same ``root`` goes on where this one stopped.
    """
    spark = bundles.sparkSession
    streamed = run_append(typed_resources(bundles), f"{root.rstrip('/')}/streamed", ["resource_type"])
    merge_streamed(spark, streamed, base, fhir_schema, root)
    merge_into_tables(spark, lambda current: {"Immunization": current["Immunization"].limit(0)}, base, fhir_schema, root, ["Immunization"])
    return score(save_risk_view(spark, fhir_schema, view_schema, terminology, root)).select(*VIEW_COLUMNS, "risk_score")


def unreadable_documents(streamed: DataFrame) -> DataFrame:
    """Path and file time of documents that were set aside."""
    return streamed.where(F.col("resource_type") == UNREADABLE).select("path", "modified")
