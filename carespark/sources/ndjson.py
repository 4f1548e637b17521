"""Exported NDJSON lines: typing, validation, decoding and landing.

An export delivers files named ``<Type>.<nnnn>.ndjson`` holding one JSON
resource per line.  Lines arrive as rows (file, line_no, value).  Each line is
parsed once to validate it and read its id and meta; typed rows are decoded with
``from_json`` against the fixed schema of the type, which keeps decimals exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark import storage
from carespark.functions.documents import one_object, with_parsed
from carespark.functions.references import versioned_id
from carespark.operators.joins import small_side
from carespark.schemas import resource_schema
from carespark.session import run_id, staged

# Why a line is set aside.
REASON_EMPTY = "empty line"
REASON_MALFORMED = "not valid JSON"
REASON_NOT_OBJECT = "not a JSON object"
REASON_NO_ID = "no string id"


def type_from_file(file: Column) -> Column:
    """Resource type named by a file: its last path segment up to the first dot."""
    return F.regexp_extract(file, r"([^/.]*)[^/]*$", 1)


def parse_instant(text: Column) -> Column:
    """Read a FHIR instant as a timestamp; no offset means UTC, bad text NULL."""
    s = F.trim(text)
    with_zone = (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit("T00:00:00Z")))
        .when(s.rlike(r"(Z|[+-]\d{2}:\d{2})$"), s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.try_to_timestamp(with_zone)


# What is read from a line whatever its type; the id keeps its JSON type.
_HEAD = "id variant, resourceType string, meta struct<versionId:string,lastUpdated:string>"


def classify(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the line's head ``_doc``, ``resource_type``, ``id`` and ``reason``.

    ``reason`` is NULL for accepted lines: a JSON object with a non-empty
    string id.  The type comes from the ``file`` column when present.
    """
    text = F.col(value)
    out = with_parsed(lines, one_object(text, _HEAD), "_doc")
    rid = F.when(F.schema_of_variant(F.col("_doc.id")) == F.lit("STRING"), F.try_variant_get(F.col("_doc.id"), "$", "string"))
    reason = (
        F.when(text.rlike(r"^\s*$"), F.lit(REASON_EMPTY))
        .when(F.col("_doc").isNull() & ~text.rlike(r"^\s*\{") & F.try_parse_json(text).isNotNull(), F.lit(REASON_NOT_OBJECT))
        .when(F.col("_doc").isNull(), F.lit(REASON_MALFORMED))
        .when(F.coalesce(rid, F.lit("")) == F.lit(""), F.lit(REASON_NO_ID))
    )
    cols = {"id": rid, "reason": reason}
    if "file" in lines.columns:
        cols["resource_type"] = type_from_file(F.col("file"))
    return out.withColumns(cols)


def meta_columns() -> dict[str, Column]:
    """``version_id`` and ``last_updated`` of a classified line."""
    return {"version_id": F.col("_doc.meta.versionId"), "last_updated": F.col("_doc.meta.lastUpdated")}


def accepted(lines: DataFrame) -> DataFrame:
    """Accepted lines with resource_type, id, id_versioned, version_id, last_updated."""
    c = classify(lines).where(F.col("reason").isNull())
    return c.withColumns(meta_columns()).withColumn(
        "id_versioned", versioned_id(F.col("resource_type"), F.col("id"))
    )


def rejected(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as resources, with a reason."""
    return classify(lines).where(F.col("reason").isNotNull()).drop("_doc", "id", "resource_type")


def decode(lines: DataFrame, resource_type: str, value: str = "value", max_nesting_level: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of one resource type (fixed schema, exact decimals), with the ``keep`` columns of the lines."""
    schema = resource_schema(resource_type, max_nesting_level)
    parsed = lines.withColumn("_r", F.from_json(F.col(value), schema))
    return parsed.select("_r.*", *keep)


def survivors(batch: DataFrame) -> DataFrame:
    """One accepted line per (resource_type, id): the latest version wins.

    Latest ``meta.lastUpdated`` read as an instant (missing or unreadable
    loses), ties to the greater line text.  A max over a struct is an
    aggregate with a map-side partial step, so a resource repeated on a large
    share of the lines does not gather in one task.
    """
    ranked = batch.select(
        "resource_type", "id",
        F.struct(parse_instant(F.col("last_updated")).alias("ts"), F.col("value").alias("value")).alias("_k"),
    )
    best = ranked.groupBy("resource_type", "id").agg(F.max("_k").alias("_k"))
    return best.select("resource_type", "id", F.col("_k.value").alias("value"))


def swap_in(spark: SparkSession, complete: str, dest: str) -> str:
    """Move a complete folder to ``dest``; a previous ``dest`` is kept as ``<dest>.replaced-<run>``."""
    if storage.exists(spark, dest):
        storage.rename(spark, dest, f"{dest.rstrip('/')}.replaced-{run_id()}")
    storage.rename(spark, complete, dest)
    return dest


def write_stage_then_swap(df: DataFrame, dest: str, partition_by: list[str], fmt: str = "text") -> str:
    """Write ``df`` to a staging folder, then move it to ``dest``.

    ``dest`` is replaced only after the new files are complete; nothing is
    deleted.  Returns the final folder.
    """
    stage = f"{dest.rstrip('/')}.staging-{run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(stage)
    return swap_in(df.sparkSession, stage, dest)


def write_named_files(lines: DataFrame, dest: str) -> str:
    """Write lines (name, line_no, value) to one text file per ``name``, replacing ``dest`` last.

    Files lie in a folder per type, the part of the name up to the first dot.
    Each file streams through one task; only its name is changed afterwards.
    """
    spark = lines.sparkSession
    stage = f"{dest.rstrip('/')}.staging-{run_id()}"
    ordered = lines.repartition("name").sortWithinPartitions("name", "line_no")
    ordered.select("value", "name").write.mode("errorifexists").partitionBy("name").text(f"{stage}/parts")

    def put(part: str) -> None:
        name = part.split("/")[-2].removeprefix("name=")
        storage.rename(spark, part, f"{stage}/files/{name.split('.')[0]}/{name}")

    written = storage.matching(spark, f"{stage}/parts/name=*/part-*")
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(put, written))
    if written:
        swap_in(spark, f"{stage}/files", dest)
    storage.discard_own(spark, stage)
    return dest


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all types in a folder of ``<Type>.<nnnn>.ndjson`` files: file, line_no (0-based), value.

    One scan reads every type.  A large file is read by several tasks, each
    from a byte position on; the lines before that position are counted once
    per part of a file, and the parts, not the lines, are put in order.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.ndjson").text(folder, lineSep="\n")
    rows = staged(
        raw.select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_from"),
            F.monotonically_increasing_id().alias("_row"), "value",
        ),
        "lines",
    )
    parts = rows.groupBy("file", "_from").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("file", "_from", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(small_side(shifts), ["file", "_from"]).select("file", (F.col("_row") + F.col("_shift")).alias("line_no"), "value")


def write_ndjson(lines: DataFrame, dest: str) -> str:
    """Write lines as text, one folder per resource type, replacing ``dest``.

    Lines are range-partitioned by (type, file, line_no) and sorted within
    partitions, so each task writes a contiguous run of lines in order and
    a large file is spread over several tasks.
    """
    typed = lines.withColumn("resource_type", type_from_file(F.col("file")))
    ordered = typed.repartitionByRange("resource_type", "file", "line_no").sortWithinPartitions(
        "resource_type", "file", "line_no"
    )
    return write_stage_then_swap(ordered.select("value", "resource_type"), dest, ["resource_type"])


def read_ndjson(
    spark, folder: str, resource_type: str, mode: str = "FAILFAST", max_nesting_level: int | None = None
) -> DataFrame:
    """Typed rows of one type from a folder of ``<Type>.<nnnn>.ndjson`` files.

    The file name gives the type; a type may span several files, found at any
    depth.  The dot after the type keeps ``Questionnaire`` files apart from
    ``QuestionnaireResponse`` files.  Malformed lines fail the read by
    default (``mode`` as for Spark's JSON reader).  Adds ``id_versioned``.
    """
    df = (
        spark.read.schema(resource_schema(resource_type, max_nesting_level))
        .option("pathGlobFilter", f"{resource_type}.*")
        .option("recursiveFileLookup", "true")
        .option("mode", mode)
        .json(folder)
    )
    return df.withColumn("id_versioned", versioned_id(resource_type, F.col("id")))
