"""Export ingest: select, validate, land, merge and build the saved risk view.

The batch is the export's NDJSON lines.  Lines are validated once (parsed to
VARIANT), typed by file name, deduplicated per resource (latest version
wins) and merged by id into the resource tables, which are catalog tables
replaced version by version.  The risk view is then rebuilt from the merged
tables and saved as a table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark import storage
from carespark.functions.references import versioned_id
from carespark.operators.joins import small_side
from carespark.operators.merge import changed_rows, merge_by_id
from carespark.plans.risk import US_RISK_VIEW_SQL, build_risk_view
from carespark.schemas import RESOURCE_TABLES, resource_schema
from carespark.session import cut_lineage, fresh_dir, run_id, staged
from carespark.sources import manifests as mf
from carespark.sources.export_files import downloaded
from carespark.sources.catalog import ensure_schema, replace_table, table_exists, table_location, write_version, writer_lock
from carespark.sources.ndjson import (
    accepted,
    classify,
    decode,
    meta_columns,
    parse_instant,
    read_lines,
    rejected,
    survivors,
    type_from_file,
    write_named_files,
    write_ndjson,
)
from carespark.sources.tables import read_table

# Resource types an export batch may merge.
MERGED_TYPES = ["Patient", "Condition", "Observation", "Immunization", "QuestionnaireResponse"]

# Default selection of the export: the types of the risk view, changed since.
EXPORT_TYPES = ["Patient", "Condition", "Observation", "Immunization"]
EXPORT_SINCE = "2024-06-01T00:00:00Z"


def encode_lines(lines: DataFrame, schema: str, lake_root: str, types: list[str] = MERGED_TYPES) -> DataFrame:
    """Save exported lines as one typed table per resource type in ``schema``; returns the accepted lines.

    Each table has the fixed schema of its type and the join key
    ``id_versioned``; every accepted line gives a row, repeats included.
    Rejected lines go to the table ``quarantine``, with a reason.  The lines
    are parsed once and kept for the tables, which are written side by side.
    """
    spark = lines.sparkSession
    known = classify(lines).withColumns(meta_columns())
    batch = staged(known.select("file", "line_no", "resource_type", "id", versioned_id(F.col("resource_type"), F.col("id")).alias("id_versioned"), "version_id", "last_updated", "value", "reason"), "lines")
    ensure_schema(spark, schema, lake_root)

    def save(rtype: str | None) -> None:
        if rtype is None:
            rows, name = batch.where("reason is not null").select("file", "line_no", "value", "reason"), "quarantine"
        else:
            own = batch.where(F.col("reason").isNull() & (F.col("resource_type") == rtype))
            rows, name = decode(own, rtype, keep=["id_versioned"]), RESOURCE_TABLES[rtype]
        replace_table(rows, f"{schema}.{name}", lake_root)

    with ThreadPoolExecutor(max_workers=len(types) + 1) as pool:
        list(pool.map(save, [None, *types]))
    return batch.where("reason is null").drop("reason", "value")


def ndjson_encode(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Save the exported lines as typed tables; accepted lines with their type, id, join key and meta."""
    return encode_lines(read_table(spark, data_dir, "ndjson_lines"), schema or run_schema("carespark_typed"), fresh_dir(spark, "lake"))


def ndjson_quarantine(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Set aside export lines that cannot be read as resources, with a reason, in a table of their own."""
    table, root = f"{schema or run_schema('carespark_rejected')}.quarantine", fresh_dir(spark, "lake")
    ensure_schema(spark, table.split(".")[0], root)
    replace_table(rejected(read_table(spark, data_dir, "ndjson_lines")).select("file", "line_no", "value", "reason"), table, root)
    return spark.table(table)


def select_export(lines: DataFrame, types: list[str], since: str) -> DataFrame:
    """Lines of the requested types changed strictly after ``since``."""
    rtype, updated = F.col("_doc.resourceType"), parse_instant(F.col("_doc.meta.lastUpdated"))
    return classify(lines).where(rtype.isin(types) & (updated > parse_instant(F.lit(since)))).select(
        "file", "line_no", rtype.alias("resource_type"), F.try_variant_get(F.col("_doc.id"), "$", "string").alias("id")
    )


def export_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines of the risk-view types changed after 2024-06-01."""
    return select_export(read_table(spark, data_dir, "ndjson_lines"), EXPORT_TYPES, EXPORT_SINCE)


def duplicate_resource_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources carried by two or more accepted lines of the batch."""
    ok = accepted(read_table(spark, data_dir, "ndjson_lines"))
    key = F.struct(parse_instant(F.col("last_updated")).alias("ts"), F.col("value").alias("v"), F.col("version_id").alias("ver"))
    per = ok.groupBy("resource_type", "id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(key).alias("_k"),
    )
    return per.where(F.col("lines") >= 2).select(
        "resource_type", "id", "lines", F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("_k.ver").alias("latest_version"),
    )


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What export manifests promise against the lines that arrived."""
    return mf.reconcile(read_table(spark, data_dir, "export_manifests"), read_table(spark, data_dir, "ndjson_lines"))


def report_missing(missing: DataFrame, schema: str, lake_root: str) -> None:
    """Save the listed files that did not arrive as ``<schema>.missing_files``."""
    ensure_schema(missing.sparkSession, schema, lake_root)
    replace_table(missing, f"{schema}.missing_files", lake_root)


def bulk_export_ingest(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Load and land every listed file's lines; returns the loaded lines.

    Listed files that are missing are saved in ``<schema>.missing_files``, by
    default in a schema of the run's own.
    """
    result = mf.bulk_export_ingest(
        read_table(spark, data_dir, "export_manifests"),
        read_table(spark, data_dir, "ndjson_lines"),
        fresh_dir(spark, "landing"),
    )
    report_missing(result.missing, schema or run_schema("carespark_export"), fresh_dir(spark, "lake"))
    return result.lines


def ndjson_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export lines as NDJSON per type; report lines and bytes read back."""
    dest = write_ndjson(read_table(spark, data_dir, "ndjson_lines"), fresh_dir(spark, "ndjson") + "/export")
    back = spark.read.text(dest)
    return back.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value")).cast("bigint").alias("bytes")
    )


@dataclass
class MergeReport:
    """Merged tables by type, what they held before, and which ids came from the batch."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    before: dict[str, DataFrame | None] = field(default_factory=dict)
    batch_ids: dict[str, DataFrame] = field(default_factory=dict)
    updates: dict[str, DataFrame] = field(default_factory=dict)


def merge_updates(updates: dict[str, DataFrame], current: dict[str, DataFrame | None]) -> MergeReport:
    """Merge each type's updates into its current rows by id."""
    report = MergeReport(before=current, updates=updates)
    for rtype, rows in updates.items():
        report.tables[rtype] = merge_by_id(current.get(rtype), rows)
        report.batch_ids[rtype] = rows.select("id")
    return report


def decoded_survivors(best: DataFrame, types: list[str]) -> dict[str, DataFrame]:
    """Surviving lines as typed rows of each type."""
    return {t: decode(best.where(F.col("resource_type") == F.lit(t)), t) for t in types}


def resource_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export batch into the resource tables; report the merged state."""
    lines = read_table(spark, data_dir, "ndjson_lines")
    current = {t: read_table(spark, data_dir, RESOURCE_TABLES[t]) for t in MERGED_TYPES}
    schema = run_schema("carespark_fhir")
    report = merge_by_catalog(spark, lines, current, schema, fresh_dir(spark, "lake"))
    out = None
    for rtype in MERGED_TYPES:
        merged = spark.table(f"{schema}.{RESOURCE_TABLES[rtype]}")
        ids = report.batch_ids[rtype].withColumn("_b", F.lit(True))
        rows = merged.join(ids, "id", "left").select(
            F.lit(rtype).alias("resource_type"), "id",
            F.col("meta.versionId").alias("version_id"), F.col("meta.lastUpdated").alias("last_updated"),
            F.coalesce(F.col("_b"), F.lit(False)).alias("from_batch"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def merge_by_catalog(
    spark: SparkSession,
    lines: DataFrame,
    base: dict[str, DataFrame],
    schema: str,
    lake_root: str,
    types: list[str] = MERGED_TYPES,
) -> MergeReport:
    """Merge the surviving lines of a batch into catalog tables; see :func:`merge_into_tables`."""
    best = cut_lineage(survivors(accepted(lines)))
    return merge_into_tables(spark, lambda _: decoded_survivors(best, types), base, schema, lake_root, types)


def merge_into_tables(
    spark: SparkSession,
    updates: Callable[[dict[str, DataFrame | None]], dict[str, DataFrame]],
    base: dict[str, DataFrame],
    schema: str,
    lake_root: str,
    types: list[str],
) -> MergeReport:
    """Merge typed updates into catalog tables ``<schema>.<table>``.

    ``updates`` gives the new rows of each type, given the current ones.  An
    absent table is created from ``base`` (the rows an earlier load
    delivered) merged with them.  A table is rewritten only when an update
    changes it, so merging the same batch again writes nothing.
    The writer locks are held from before the tables are read until all are
    written; a merge that overlaps another one fails and changes nothing.
    """
    ensure_schema(spark, schema, lake_root)
    with ExitStack() as locks:
        for rtype in types:
            locks.enter_context(writer_lock(spark, f"{schema}.{RESOURCE_TABLES[rtype]}"))
        return _merge_locked(spark, updates, base, schema, lake_root, types)


def _merge_locked(spark: SparkSession, updates: Callable, base: dict[str, DataFrame], schema: str, lake_root: str, types: list[str]) -> MergeReport:
    current: dict[str, DataFrame | None] = {}
    for rtype in types:
        name = f"{schema}.{RESOURCE_TABLES[rtype]}"
        if table_exists(spark, name):
            spark.catalog.refreshTable(name)
            # Read by path, so that the frame keeps showing this version.
            current[rtype] = spark.read.schema(resource_schema(rtype)).parquet(table_location(spark, name))
        else:
            b = base.get(rtype)
            current[rtype] = b.select(*[F.col(c) for c in resource_schema(rtype).fieldNames()]) if b is not None else None
    report = merge_updates(updates(current), current)

    def write(rtype: str) -> None:
        name = f"{schema}.{RESOURCE_TABLES[rtype]}"
        if table_exists(spark, name) and changed_rows(current[rtype], report.updates[rtype]).limit(1).count() == 0:
            return
        if report.tables[rtype] is not None:
            write_version(report.tables[rtype], name, lake_root)

    # The tables are independent: their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(types)) as pool:
        list(pool.map(write, types))
    for rtype in types:
        name = f"{schema}.{RESOURCE_TABLES[rtype]}"
        if table_exists(spark, name):
            spark.catalog.refreshTable(name)
            report.tables[rtype] = spark.table(name)
    return report


def load_export(spark: SparkSession, manifests: DataFrame, lines: DataFrame, base: dict[str, DataFrame], schema: str, lake_root: str) -> DataFrame:
    """Load an export into the tables of ``schema``; returns an account of every line per type.

    ``lines`` are the lines of the exported files, for instance as
    :func:`carespark.sources.export_files.downloaded` reads them.

    1. Land the lines of listed files as ``<Type>/<Type>.<nnnn>.ndjson``
       below ``<lake_root>/landing``, replacing the folder last.
    2. Read the landed folder back as one source of all types.  Save listed
       files without lines in ``missing_files``, and rejected lines (file,
       line number, reason) in ``quarantine``.
    3. Merge the surviving line of each resource into its table by id.

    The account has one row per type: files listed and missing, lines, and how
    many of them were rejected, superseded by another line, or updated or
    inserted a row, and the rows of the table afterwards.
    """
    names = cut_lineage(mf.landing_names(mf.listed_files(manifests).withColumn("type", type_from_file(F.col("url")))))
    by_url = names.select(F.col("url").alias("file"), F.col("landed_file").alias("name"))
    folder = f"{lake_root.rstrip('/')}/landing"
    write_named_files(lines.join(small_side(by_url), "file").select("name", "line_no", "value"), folder)
    landed = read_lines(spark, folder) if storage.exists(spark, folder) else lines.select("file", "line_no", "value").limit(0)
    arrived = landed.withColumn("name", F.element_at(F.split("file", "/"), -1)).drop("file").join(small_side(by_url), "name")
    batch = staged(classify(arrived).withColumns(meta_columns()).select("file", "line_no", "resource_type", "id", "last_updated", "value", "reason"), "batch")
    missing = names.join(batch.select(F.col("file").alias("url")).distinct(), "url", "left_anti").select("url", "type")
    report_missing(missing, schema, lake_root)
    replace_table(batch.where("reason is not null").select("file", "line_no", "value", "reason"), f"{schema}.quarantine", lake_root)
    best = cut_lineage(survivors(batch.where("reason is null")))
    merged = merge_into_tables(spark, lambda _: decoded_survivors(best, MERGED_TYPES), base, schema, lake_root, MERGED_TYPES)
    return _account(names, missing, batch, merged)


def download_export(spark: SparkSession, manifests: DataFrame, base: dict[str, DataFrame], schema: str, lake_root: str, token: str | None = None) -> DataFrame:
    """Fetch every listed file and load it, as :func:`load_export` does.

    Files that do not exist are reported as missing.  Any other failed
    download stops the job before the landing folder or a table changes.
    """
    lines = staged(downloaded(mf.listed_files(manifests), token), "downloads")
    return load_export(spark, manifests, lines, base, schema, lake_root)


def export_load_report(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Load the exported lines into resource tables; an account of every line per resource type."""
    base = {t: read_table(spark, data_dir, RESOURCE_TABLES[t]) for t in MERGED_TYPES}
    manifests, lines = (read_table(spark, data_dir, n) for n in ("export_manifests", "ndjson_lines"))
    return load_export(spark, manifests, lines, base, schema or run_schema("carespark_load"), fresh_dir(spark, "lake"))


def _account(names: DataFrame, missing: DataFrame, batch: DataFrame, merged: MergeReport) -> DataFrame:
    one = F.count(F.lit(1))
    parts = [
        names.groupBy(F.col("type").alias("resource_type")).agg(one.alias("files")),
        missing.groupBy(F.col("type").alias("resource_type")).agg(one.alias("missing_files")),
        batch.groupBy("resource_type").agg(one.alias("lines"), F.count("reason").alias("rejected")),
    ]
    for rtype in MERGED_TYPES:
        updates, before = merged.batch_ids[rtype], merged.before[rtype]
        known = updates.limit(0) if before is None else updates.join(before.select("id"), "id", "left_semi")
        for rows, name in ((updates, "kept"), (known, "updated"), (merged.tables[rtype], "total")):
            parts.append(rows.agg(one.alias(name)).select(F.lit(rtype).alias("resource_type"), name))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    counts = ["files", "missing_files", "lines", "rejected", "kept", "updated", "total"]
    sums = every.where(F.col("resource_type").isin(MERGED_TYPES)).groupBy("resource_type").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return sums.select(
        "resource_type", "files", "missing_files", "lines", "rejected",
        (F.col("lines") - F.col("rejected") - F.col("kept")).alias("superseded"), "updated", (F.col("kept") - F.col("updated")).alias("inserted"), "total",
    )


def save_risk_view(spark: SparkSession, fhir_schema: str, view_schema: str, terminology: dict[str, DataFrame], lake_root: str) -> DataFrame:
    """Build the risk view from the tables of ``fhir_schema``, save it as ``<view_schema>.covid19_view`` and read it back."""
    view = build_risk_view(*[spark.table(f"{fhir_schema}.{RESOURCE_TABLES[t]}") for t in EXPORT_TYPES], **terminology)
    ensure_schema(spark, view_schema, lake_root)
    replace_table(view, f"{view_schema}.covid19_view", lake_root)
    spark.catalog.refreshTable(f"{view_schema}.covid19_view")
    return spark.table(f"{view_schema}.covid19_view")


def read_terminology(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in ["concept_edges", "valueset_members", "unit_factors"]}


def run_schema(prefix: str) -> str:
    """A catalog schema name unique to this run."""
    return f"{prefix}_{run_id().replace('-', '_').lower()}"


def covid_view_etl(spark: SparkSession, data_dir: str, fhir_schema: str | None = None,
                   view_schema: str | None = None) -> DataFrame:
    """Export lines listed by manifests merged into the resource tables; risk view saved and read back.

    Without schema names the run writes to schemas of its own, seeded from
    the typed tables of ``data_dir``.
    """
    fhir_schema = fhir_schema or run_schema("carespark_fhir")
    lake_root = fresh_dir(spark, "lake")
    base = {t: read_table(spark, data_dir, RESOURCE_TABLES[t]) for t in MERGED_TYPES}
    load_export(spark, read_table(spark, data_dir, "export_manifests"), read_table(spark, data_dir, "ndjson_lines"), base, fhir_schema, lake_root)
    return save_risk_view(spark, fhir_schema, view_schema or run_schema("carespark_sql"), read_terminology(spark, data_dir), lake_root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


_TYPE_SQL = "regexp_extract(file, '([^/.]*)[^/]*$', 1)"
_ACCEPTED_SQL = (
    "CASE WHEN json_valid(value) THEN json_type(value, '$.id') = 'VARCHAR' "
    "AND json_extract_string(value, '$.id') <> '' ELSE false END"
)

NDJSON_ENCODE_SQL = f"""SELECT file, line_no, {_TYPE_SQL} AS resource_type, json_extract_string(value, '$.id') AS id,
  {_TYPE_SQL} || '/' || json_extract_string(value, '$.id') AS id_versioned,
  json_extract_string(value, '$.meta.versionId') AS version_id,
  json_extract_string(value, '$.meta.lastUpdated') AS last_updated
FROM ndjson_lines WHERE {_ACCEPTED_SQL}"""

NDJSON_QUARANTINE_SQL = f"""SELECT file, line_no, value,
  CASE WHEN regexp_matches(value, '^\\s*$') THEN 'empty line'
       WHEN NOT json_valid(value) THEN 'not valid JSON'
       WHEN json_type(value) <> 'OBJECT' THEN 'not a JSON object'
       ELSE 'no string id' END AS reason
FROM ndjson_lines WHERE NOT coalesce({_ACCEPTED_SQL}, false)"""

EXPORT_SELECT_SQL = """SELECT file, line_no, json_extract_string(value, '$.resourceType') AS resource_type,
  json_extract_string(value, '$.id') AS id
FROM ndjson_lines
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_extract_string(value, '$.resourceType') IN ('Patient', 'Condition', 'Observation', 'Immunization')
  AND TRY_CAST(json_extract_string(value, '$.meta.lastUpdated') AS TIMESTAMPTZ) > TIMESTAMPTZ '2024-06-01 00:00:00+00'"""

_RANKED_SQL = f"""ok AS (
  SELECT {_TYPE_SQL} AS resource_type, json_extract_string(value, '$.id') AS id, value,
         json_extract_string(value, '$.meta.versionId') AS ver,
         TRY_CAST(json_extract_string(value, '$.meta.lastUpdated') AS TIMESTAMPTZ) AS ts
  FROM ndjson_lines WHERE {_ACCEPTED_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY resource_type, id ORDER BY ts DESC NULLS LAST, value DESC) AS rn
  FROM ok)"""

DUPLICATE_RESOURCE_LINES_SQL = f"""WITH {_RANKED_SQL}
SELECT resource_type, id, count(*) AS lines, count(DISTINCT value) AS distinct_values,
       max(CASE WHEN rn = 1 THEN ver END) AS latest_version
FROM ranked GROUP BY 1, 2 HAVING count(*) >= 2"""

_LISTED_SQL = """listed AS (
  SELECT o.url AS url, min(o.type) AS type, max(o.count) AS declared
  FROM (SELECT unnest(output) AS o FROM export_manifests) WHERE o.url IS NOT NULL GROUP BY 1)"""

MANIFEST_RECONCILE_SQL = f"""WITH {_LISTED_SQL},
d AS (SELECT file, count(*) AS n FROM ndjson_lines GROUP BY 1)
SELECT l.url, l.type, l.declared, coalesce(d.n, 0) AS delivered, d.n IS NULL AS missing
FROM listed l LEFT JOIN d ON d.file = l.url"""

BULK_EXPORT_INGEST_SQL = f"""WITH {_LISTED_SQL}
SELECT l.type AS resource_type, n.file, n.line_no, n.value FROM ndjson_lines n JOIN listed l ON l.url = n.file"""

NDJSON_WRITE_SQL = f"""SELECT {_TYPE_SQL} AS resource_type, count(*) AS lines, sum(strlen(value)) AS bytes
FROM ndjson_lines GROUP BY 1"""

_BASE_META_SQL = """SELECT 'Patient' AS resource_type, id, meta.versionId AS version_id, meta.lastUpdated AS last_updated FROM patients
  UNION ALL SELECT 'Condition', id, meta.versionId, meta.lastUpdated FROM conditions
  UNION ALL SELECT 'Observation', id, meta.versionId, meta.lastUpdated FROM observations
  UNION ALL SELECT 'Immunization', id, meta.versionId, meta.lastUpdated FROM immunizations
  UNION ALL SELECT 'QuestionnaireResponse', id, meta.versionId, meta.lastUpdated FROM responses"""

RESOURCE_MERGE_SQL = f"""WITH {_RANKED_SQL},
best AS (SELECT * FROM ranked WHERE rn = 1 AND resource_type IN
         ('Patient', 'Condition', 'Observation', 'Immunization', 'QuestionnaireResponse'))
SELECT b.resource_type, b.id, b.version_id, b.last_updated, false AS from_batch
FROM ({_BASE_META_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM best s WHERE s.resource_type = b.resource_type AND s.id = b.id)
UNION ALL
SELECT resource_type, id, json_extract_string(value, '$.meta.versionId'),
       json_extract_string(value, '$.meta.lastUpdated'), true FROM best"""

EXPORT_LOAD_REPORT_SQL = f"""WITH listed AS (
  SELECT DISTINCT o.url AS file FROM (SELECT unnest(output) AS o FROM export_manifests) WHERE o.url IS NOT NULL),
batch AS (SELECT n.* FROM ndjson_lines n JOIN listed USING (file)),
{_RANKED_SQL.replace("FROM ndjson_lines", "FROM batch")},
tables AS ({_BASE_META_SQL}),
types(resource_type) AS (VALUES ('Patient'), ('Condition'), ('Observation'), ('Immunization'), ('QuestionnaireResponse')),
files AS (SELECT {_TYPE_SQL} AS resource_type, count(*) AS files,
                 count(*) FILTER (WHERE file NOT IN (SELECT file FROM ndjson_lines)) AS missing FROM listed GROUP BY 1),
lines AS (SELECT {_TYPE_SQL} AS resource_type, count(*) AS lines, count(*) FILTER (WHERE NOT coalesce({_ACCEPTED_SQL}, false)) AS rejected
          FROM batch GROUP BY 1),
merged AS (SELECT r.resource_type, count(*) FILTER (WHERE rn > 1) AS superseded,
                  count(*) FILTER (WHERE rn = 1 AND (r.resource_type, r.id) IN (SELECT (resource_type, id) FROM tables)) AS updated,
                  count(*) FILTER (WHERE rn = 1 AND (r.resource_type, r.id) NOT IN (SELECT (resource_type, id) FROM tables)) AS inserted
           FROM ranked r GROUP BY 1),
sizes AS (SELECT resource_type, count(*) AS total FROM tables GROUP BY 1)
SELECT resource_type, coalesce(files, 0), coalesce(missing, 0), coalesce(lines, 0), coalesce(rejected, 0), coalesce(superseded, 0),
       coalesce(updated, 0), coalesce(inserted, 0), coalesce(total, 0) + coalesce(inserted, 0)
FROM types LEFT JOIN files USING (resource_type) LEFT JOIN lines USING (resource_type) LEFT JOIN merged USING (resource_type)
           LEFT JOIN sizes USING (resource_type)"""

# JSON shapes of the fields the risk view reads, per merged table.
_VIEW_FIELDS = {
    "patients": ("Patient", "id, gender, birthDate, address",
                 '{"id":"VARCHAR","gender":"VARCHAR","birthDate":"VARCHAR",'
                 '"address":[{"postalCode":"VARCHAR","country":"VARCHAR"}]}'),
    "conditions": ("Condition", "id, subject, code",
                   '{"id":"VARCHAR","subject":{"reference":"VARCHAR"},'
                   '"code":{"coding":[{"system":"VARCHAR","code":"VARCHAR"}]}}'),
    "observations": ("Observation", "id, subject, code, valueQuantity",
                     '{"id":"VARCHAR","subject":{"reference":"VARCHAR"},'
                     '"code":{"coding":[{"system":"VARCHAR","code":"VARCHAR"}]},'
                     '"valueQuantity":{"value":"DECIMAL(32,6)","code":"VARCHAR"}}'),
    "immunizations": ("Immunization", "id, patient, vaccineCode",
                      '{"id":"VARCHAR","patient":{"reference":"VARCHAR"},'
                      '"vaccineCode":{"coding":[{"system":"VARCHAR","code":"VARCHAR"}]}}'),
}


def _etl_sql() -> str:
    listed_lines = f"""batch AS (SELECT n.* FROM ndjson_lines n WHERE n.file IN (
    SELECT o.url FROM (SELECT unnest(output) AS o FROM export_manifests) WHERE o.url IS NOT NULL))"""
    ranked = _RANKED_SQL.replace("FROM ndjson_lines", "FROM batch")
    ctes = [listed_lines, ranked]
    for table, (rtype, cols, shape) in _VIEW_FIELDS.items():
        parsed = ", ".join(f"j.{c.strip()}" for c in cols.split(","))
        ctes.append(f"""{table} AS (
  SELECT {cols} FROM read_parquet_{table} t
  WHERE id NOT IN (SELECT id FROM ranked WHERE rn = 1 AND resource_type = '{rtype}')
  UNION ALL
  SELECT {parsed} FROM (SELECT json_transform(value, '{shape}') AS j FROM ranked
                        WHERE rn = 1 AND resource_type = '{rtype}'))""")
    body = US_RISK_VIEW_SQL.replace("WITH RECURSIVE ", "", 1)
    sql = "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + body
    for table in _VIEW_FIELDS:
        sql = sql.replace(f"read_parquet_{table}", f"main.{table}")
    return sql


COVID_VIEW_ETL_SQL = _etl_sql()
