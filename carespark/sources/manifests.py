"""Bulk-export manifests: which files an export promised, and landing them.

A manifest lists ``output`` entries (type, url, count).  The listed files
are the distinct urls of all entries; a manifest with no ``output`` lists
none.  Landing writes each listed file's lines to a file of its own, named
``<Type>.<nnnn>.ndjson`` with one counter across all entries, in a folder per type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.operators.joins import small_side
from carespark.sources.ndjson import type_from_file, write_named_files


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """One row per output entry: transactionTime, request, position, type, url, count."""
    return manifests.select(
        "transactionTime", "request", F.posexplode("output").alias("position", "e")
    ).select("transactionTime", "request", "position", "e.type", "e.url", F.col("e.count").alias("count"))


def listed_files(manifests: DataFrame) -> DataFrame:
    """Distinct listed urls with their type (smallest when entries disagree),
    largest declared count and the order of first listing."""
    e = manifest_entries(manifests).where(F.col("url").isNotNull())
    return e.groupBy("url").agg(
        F.min("type").alias("type"),
        F.max("count").alias("declared"),
        F.min(F.struct("transactionTime", "request", "position")).alias("_first"),
    )


def reconcile(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed url: type, declared count, delivered lines and missing flag."""
    delivered = lines.groupBy(F.col("file").alias("_file")).agg(F.count(F.lit(1)).alias("delivered"))
    listed = listed_files(manifests)
    return listed.join(delivered, listed.url == delivered._file, "left").select(
        "url", "type", F.col("declared").cast("bigint").alias("declared"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        F.col("delivered").isNull().alias("missing"),
    )


@dataclass
class IngestResult:
    """What an export ingest loaded, what it could not find, where it landed."""

    lines: DataFrame
    missing: DataFrame
    landing_dir: str | None


def landing_names(listed: DataFrame) -> DataFrame:
    """:func:`listed_files` with their type and the name each lands under.

    The landing counter numbers the listed files in the order they were
    first listed.  Listed files are export metadata (one row per file), so
    numbering them needs no partitioning.  A file listed without a type gets
    the one its own name gives.
    """
    number = F.row_number().over(Window.orderBy("_first", "url")) - 1
    return listed.select(
        "url", "type", F.format_string("%s.%04d.ndjson", F.coalesce("type", type_from_file(F.col("url"))), number).alias("landed_file")
    )


def ingest_lines(manifests: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of listed files tagged with type and landing name; missing files."""
    listed = landing_names(listed_files(manifests))
    # One row per listed file: broadcast after a size check, so lines are
    # matched map-side and a file holding many lines is not shuffled to one task.
    files = small_side(
        listed.select(F.col("url").alias("file"), F.col("type").alias("resource_type"), "landed_file")
    )
    picked = lines.select("file", "line_no", "value").join(files, "file").select("resource_type", "file", "line_no", "value", "landed_file")
    missing = listed.join(lines.select(F.col("file").alias("url")).distinct(), "url", "left_anti").select(
        "url", "type"
    )
    return picked, missing


def land(picked: DataFrame, landing_dir: str) -> str:
    """Land picked lines as ``<landing_dir>/<Type>/<Type>.<nnnn>.ndjson``, replacing the folder last."""
    return write_named_files(picked.select(F.col("landed_file").alias("name"), "line_no", "value"), landing_dir)


def bulk_export_ingest(manifests: DataFrame, lines: DataFrame, landing_dir: str | None) -> IngestResult:
    """Load every listed file's lines, report missing files, land the lines."""
    picked, missing = ingest_lines(manifests, lines)
    landed = land(picked, landing_dir) if landing_dir else None
    return IngestResult(picked.drop("landed_file"), missing, landed)
