"""Streaming jobs over Bundle files and NDJSON export files.

Sources are file streams: one Bundle document per file (``wholetext``), or
one NDJSON export file per file.  Every job keeps its checkpoint next to its
output so the two share a lifetime, and is run with ``availableNow`` so a run
processes what has arrived and stops; a later run on the same checkpoint
continues where it stopped, with no file counted twice.

Sinks:

* append jobs write Parquet through the file sink, whose commit log makes a
  restart add no duplicates;
* small running aggregates keep their state in the checkpoint and publish
  each micro-batch's complete result as a new version of a catalog table;
* keyed state (incremental risk flags) arrives in update mode and replaces
  the rows of the changed keys;
* the patient upsert merges each micro-batch into a table keyed by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.collections import first_present
from carespark.functions.references import patient_key
from carespark.operators.joins import BROADCAST_ROW_LIMIT, checked_rows, small_side
from carespark.operators.quantities import canonicalize, in_range
from carespark.operators.terminology import at_or_below, value_set
from carespark.plans.risk import (
    BMI_CANONICAL_THRESHOLD,
    BMI_CANONICAL_UNIT,
    BODY_MASS_INDEX,
    COVID_VACCINES,
    FLAGS,
    HEART_DISEASE,
    KIDNEY_DISEASE,
)
from carespark.sources import bundles as bd
from carespark.sources.catalog import ensure_schema, replace_table, table_exists
from carespark.sources.ndjson import accepted, classify, parse_instant

BUNDLE_KEEP = ["path", "modified"]


def bundle_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of Bundle files: path, modified (file time) and value (whole text)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        "value",
    )


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _publish(name: str, root: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, name, root)

    return write


def gender_counts(bundles: DataFrame) -> DataFrame:
    """Running count of Patient entries per gender as written."""
    p = bd.patients(bd.bundle_entries(bundles, keep=BUNDLE_KEEP), [])
    return p.groupBy("gender").agg(F.count(F.lit(1)).alias("count"))


def condition_code_counts(bundles: DataFrame) -> DataFrame:
    """Running count of Condition entries per first-coding (system, code)."""
    c = bd.conditions(bd.bundle_entries(bundles, keep=BUNDLE_KEEP), [])
    return c.groupBy("code_system", "code").agg(F.count(F.lit(1)).alias("conditions"))


def run_running_aggregate(agg: DataFrame, table: str, root: str) -> DataFrame:
    """Keep ``agg`` current in catalog table ``table``; checkpoint under ``root``."""
    schema = table.split(".")[0]
    ensure_schema(agg.sparkSession, schema, root)
    checkpoint = f"{root.rstrip('/')}/{table.replace('.', '/')}/_checkpoint"
    _run(agg.writeStream.outputMode("complete").foreachBatch(_publish(table, root)), checkpoint)
    return _fresh_table(agg.sparkSession, table)


def _fresh_table(spark: SparkSession, table: str) -> DataFrame:
    """Read ``table`` as last published.

    Micro-batches run in a cloned session, so this session may still cache
    the table's previous location.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def run_keyed_updates(agg: DataFrame, key: str, table: str, root: str) -> DataFrame:
    """Keep ``agg`` current in ``table`` from update-mode micro-batches.

    Each micro-batch carries only the keys whose aggregate changed, with
    their full current values from the stream's state; they replace the
    table's rows for those keys.  A replayed micro-batch writes the same rows.
    """
    spark = agg.sparkSession
    ensure_schema(spark, table.split(".")[0], root)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        if table_exists(session, table):
            session.catalog.refreshTable(table)
            current = session.table(table)
            batch = current.join(batch.select(key), key, "left_anti").unionByName(batch)
        replace_table(batch, table, root)

    checkpoint = f"{root.rstrip('/')}/{table.replace('.', '/')}/_checkpoint"
    _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return _fresh_table(spark, table)


def condition_rows(bundles: DataFrame) -> DataFrame:
    """Condition entries of parseable documents: id, subject, code_system, code."""
    return bd.conditions(bd.bundle_entries(bundles, keep=BUNDLE_KEEP), BUNDLE_KEEP)


def unparseable_files(bundles: DataFrame) -> DataFrame:
    return bundles.where(~bd.parseable(bundles)).select(
        "path", "modified", F.lit("not valid JSON").alias("reason")
    )


def run_append(rows: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append a stream to a Parquet folder; its checkpoint lives inside it."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", table_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(writer, f"{table_dir.rstrip('/')}/_checkpoint")
    return rows.sparkSession.read.parquet(table_dir)


def run_conditions_append(bundles: DataFrame, root: str) -> DataFrame:
    """Append streamed Conditions to ``<root>/conditions``, quarantine bad files."""
    run_append(unparseable_files(bundles), f"{root.rstrip('/')}/quarantine")
    return run_append(condition_rows(bundles), f"{root.rstrip('/')}/conditions")


def code_set_predicate(targets: DataFrame):
    """Predicate over a coding struct: its (system, code) is one of ``targets``.

    Streams match codings inside the row so that an entry with several
    matching codings still yields one row, without state.
    """
    keys = [f"{r.system}\u0000{r.code}" for r in targets.select("system", "code").distinct().collect()]
    return lambda c: F.concat(c.system, F.lit("\u0000"), c.code).isin(keys)


def bmi_alerts(bundles: DataFrame, unit_factors: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """BMI observations above 30 kg/m2 (converted to g/m2), one row per entry.

    An entry qualifies with a LOINC 39156-5 coding; given ``edges``, codes
    below it in the hierarchy qualify too.
    """
    if edges is None:
        def is_bmi(c):
            return (c.system == F.lit(BODY_MASS_INDEX.system)) & (c.code == F.lit(BODY_MASS_INDEX.code))
    else:
        targets, _ = at_or_below(edges, [BODY_MASS_INDEX])
        is_bmi = code_set_predicate(targets)
    obs = bd.observations(bd.bundle_entries(bundles, keep=BUNDLE_KEEP), BUNDLE_KEEP)
    hits = obs.where(F.coalesce(F.exists("coding", is_bmi), F.lit(False)))
    q = hits.withColumn("_q", F.struct(F.col("value").alias("value"), F.col("unit").alias("code")))
    canon = canonicalize(q, "_q", unit_factors)
    # Values too large for a canonical value are compared in their own unit.
    grams = {r.code: r.factor for r in unit_factors.where(F.col("canonical_code") == BMI_CANONICAL_UNIT).select("code", "factor").collect()}
    large = F.lit(False)
    for code, factor in grams.items():
        large = large | ((F.col("unit") == code) & (F.col("value") > F.lit(BMI_CANONICAL_THRESHOLD) / F.lit(factor)))
    above = (F.col("canonical_code") == BMI_CANONICAL_UNIT) & (F.col("canonical_value") > F.lit(BMI_CANONICAL_THRESHOLD))
    return canon.where(F.when(in_range(F.col("value")), above).otherwise(large)).select("path", "modified", "id", "subject", "value")


def run_bmi_alerts(bundles: DataFrame, unit_factors: DataFrame, root: str, edges: DataFrame | None = None) -> DataFrame:
    """Append BMI alerts to ``<root>/bmi_alerts`` with a checkpoint."""
    return run_append(bmi_alerts(bundles, unit_factors, edges), f"{root.rstrip('/')}/bmi_alerts")


def file_counts(bundles: DataFrame) -> DataFrame:
    """Running number of files and of files that do not parse as JSON (one row)."""
    return bundles.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~bd.parseable(bundles)).alias("unparseable"),
    )


def distinct_documents(bundles: DataFrame) -> DataFrame:
    """Running number of distinct document texts (one row).

    Documents are deduplicated by SHA-256 of their text in the stream's
    state; only the count is published.
    """
    keyed = bundles.select(F.sha2(F.col("value"), 256).alias("doc_hash"))
    return keyed.dropDuplicates(["doc_hash"]).agg(F.count(F.lit(1)).alias("distinct_documents"))


def run_unique_bundles(bundles_stream, table_prefix: str, root: str) -> DataFrame:
    """Files, distinct documents and unparseable files of a Bundle stream.

    ``bundles_stream`` builds the source stream (called once per query).
    """
    files = run_running_aggregate(file_counts(bundles_stream()), f"{table_prefix}_files", root)
    docs = run_running_aggregate(distinct_documents(bundles_stream()), f"{table_prefix}_documents", root)
    return unique_bundle_summary(files, docs)


def unique_bundle_summary(files: DataFrame, docs: DataFrame) -> DataFrame:
    """One row from the two published single-row results (zeros before any file)."""
    both = files.select(
        F.col("files").cast("bigint").alias("files"), F.lit(None).cast("bigint").alias("distinct_documents"),
        F.col("unparseable").cast("bigint").alias("unparseable"),
    ).unionByName(
        docs.select(
            F.lit(None).cast("bigint").alias("files"), F.col("distinct_documents").cast("bigint").alias("distinct_documents"),
            F.lit(None).cast("bigint").alias("unparseable"),
        )
    )
    return both.agg(
        F.coalesce(F.max("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.max("distinct_documents"), F.lit(0)).cast("bigint").alias("distinct_documents"),
        F.coalesce(F.max("unparseable"), F.lit(0)).cast("bigint").alias("unparseable"),
    )


def patient_candidates(bundles: DataFrame) -> DataFrame:
    """Patient entries ranked for the upsert: latest lastUpdated, then file time, then path."""
    p = bd.patients(bd.bundle_entries(bundles, keep=BUNDLE_KEEP), BUNDLE_KEEP)
    return p.where(F.col("id").isNotNull()).select(
        "id",
        F.struct(
            parse_instant(F.col("last_updated")).alias("ts"),
            F.col("modified").alias("modified"),
            F.col("path").alias("path"),
            F.col("gender").alias("gender"),
            F.col("birthDate").alias("birthDate"),
            F.col("last_updated").alias("last_updated"),
        ).alias("rank"),
    )


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id with the greatest rank (partial aggregate, skew-safe)."""
    return rows.groupBy("id").agg(F.max("rank").alias("rank"))


def run_patients_upsert(bundles: DataFrame, table: str, root: str) -> DataFrame:
    """Merge each micro-batch's Patients into ``table`` by id; returns the table.

    A row is replaced only by a candidate ranking higher, so late files with
    older content change nothing and a replayed micro-batch is harmless.
    """
    spark = bundles.sparkSession
    ensure_schema(spark, table.split(".")[0], root)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        incoming = latest_per_id(batch)
        session = batch.sparkSession
        if table_exists(session, table):
            session.catalog.refreshTable(table)
            incoming = latest_per_id(session.table(table).unionByName(incoming))
        replace_table(incoming, table, root)

    checkpoint = f"{root.rstrip('/')}/{table.replace('.', '/')}/_checkpoint"
    _run(patient_candidates(bundles).writeStream.foreachBatch(merge), checkpoint)
    return _fresh_table(spark, table).select(
        "id", "rank.gender", "rank.birthDate", F.col("rank.last_updated").alias("last_updated")
    )


def ndjson_file_lines(files: DataFrame) -> DataFrame:
    """Lines of whole NDJSON files: file, line_no (0-based), value.

    ``files`` has ``file`` and ``value`` (the whole text); one trailing line
    break ends the file and does not start a line.
    """
    text = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select("file", F.posexplode(F.split(text, "\n")).alias("line_no", "value")).select(
        "file", F.col("line_no").cast("bigint").alias("line_no"), "value"
    )


def run_ndjson_ingest(files: DataFrame, root: str) -> DataFrame:
    """Append accepted lines to a table per resource type, quarantine the rest.

    Returns the accepted lines read back from ``<root>/resources``.
    """
    lines = ndjson_file_lines(files)
    ok = accepted(lines).select(
        "file", "line_no", "resource_type", "id", "version_id", "last_updated", "value"
    )
    bad = classify(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")
    run_append(bad, f"{root.rstrip('/')}/quarantine")
    return run_append(ok, f"{root.rstrip('/')}/resources", ["resource_type"]).select(
        "file", "line_no", "resource_type", "id", "version_id", "last_updated"
    )


# Which labels each streamed resource type may set.
_FLAG_SOURCES = {"Condition": ["HD", "CKD"], "Observation": ["BMI"], "Immunization": ["VAX"]}


def risk_flag_rows(bundles: DataFrame, edges: DataFrame, members: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Per streamed entry: patient key, flags and (for Patients) demographics.

    Flags follow the risk view: any coding of a Condition at or below heart
    or kidney disease, a BMI Observation above 30 kg/m2 in g/m2, an
    Immunization coding in the COVID-19 vaccine set.
    """
    targets, n = at_or_below(edges, [HEART_DISEASE, KIDNEY_DISEASE, BODY_MASS_INDEX])
    vax = value_set(members, COVID_VACCINES, "VAX")
    codes = small_side(
        targets.unionByName(vax).select(F.col("system").alias("_s"), F.col("code").alias("_c"), F.col("label").alias("_label")),
        n + checked_rows(vax, BROADCAST_ROW_LIMIT),
    )
    entries = bd.bundle_entries(bundles, keep=BUNDLE_KEEP)
    keys = "array<struct<system:string,code:string>>"
    r = F.col("resource")
    subject = bd.resolve(F.try_variant_get(r, "$.subject.reference", "string"), F.col("patient_links"))
    patient = bd.resolve(F.try_variant_get(r, "$.patient.reference", "string"), F.col("patient_links"))
    cond = entries.where(F.col("resource_type") == "Condition").select(
        F.lit("Condition").alias("_kind"), patient_key(subject).alias("patient_id"),
        F.try_variant_get(r, "$.code.coding", keys).alias("coding"),
    )
    obs = canonicalize(
        bd.observations(entries, []).withColumn("_q", F.struct(F.col("value").alias("value"), F.col("unit").alias("code"))),
        "_q", unit_factors,
    ).where(
        (F.col("canonical_code") == BMI_CANONICAL_UNIT) & (F.col("canonical_value") > F.lit(BMI_CANONICAL_THRESHOLD))
    ).select(F.lit("Observation").alias("_kind"), patient_key(F.col("subject")).alias("patient_id"), "coding")
    imm = entries.where(F.col("resource_type") == "Immunization").select(
        F.lit("Immunization").alias("_kind"), patient_key(patient).alias("patient_id"),
        F.try_variant_get(r, "$.vaccineCode.coding", keys).alias("coding"),
    )
    coded = cond.unionByName(obs).unionByName(imm).select("_kind", "patient_id", F.explode("coding").alias("cd"))
    allowed = F.lit(False)
    for kind, labels in _FLAG_SOURCES.items():
        allowed = allowed | ((F.col("_kind") == kind) & F.col("_label").isin(labels))
    hits = coded.join(codes, (F.col("cd.system") == codes._s) & (F.col("cd.code") == codes._c)).where(allowed).select(
        "patient_id",
        (F.col("_label") == "HD").alias("hasHD"),
        (F.col("_label") == "CKD").alias("hasCKD"),
        (F.col("_label") == "BMI").alias("hasBMIOver30"),
        (F.col("_label") == "VAX").alias("isCovidVaccinated"),
        F.lit(None).cast("struct<ts:timestamp,gender:string,birthDate:string,postalCode:string,country:string>").alias("demo"),
    )
    false = F.lit(False)
    pats = bd.patients(entries, []).select(
        F.col("id").alias("patient_id"), false.alias("hasHD"), false.alias("hasCKD"),
        false.alias("hasBMIOver30"), false.alias("isCovidVaccinated"),
        F.struct(
            parse_instant(F.col("last_updated")).alias("ts"), "gender", "birthDate",
            first_present(F.col("address.postalCode")).alias("postalCode"),
            first_present(F.col("address.country")).alias("country"),
        ).alias("demo"),
    )
    return hits.unionByName(pats).where(F.col("patient_id").isNotNull())


def incremental_risk_view(rows: DataFrame) -> DataFrame:
    """Running per-patient flags and latest demographics."""
    return rows.groupBy("patient_id").agg(
        *[F.bool_or(f).alias(f) for f in FLAGS], F.max("demo").alias("demo")
    )


def risk_view_from_state(state: DataFrame) -> DataFrame:
    """US patients seen in a Patient entry, with their current flags."""
    return state.where(F.col("demo.country") == "US").select(
        F.col("patient_id").alias("id"), "demo.gender", "demo.birthDate", "demo.postalCode", *FLAGS
    )
