"""Patient-level reports: demographics, addresses, child links, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.collections import first_present
from carespark.functions.references import patient_key
from carespark.operators.joins import spread_left_join
from carespark.operators.reverse import known_patient_rows
from carespark.plans.risk import area_code
from carespark.schemas import RESOURCE_TABLES
from carespark.sources.tables import read_conditions, read_observations, read_table

# Child tables, their resource type and the column holding the patient link.
PATIENT_LINKS = [
    ("Condition", "conditions", "subject"),
    ("Observation", "observations", "subject"),
    ("Immunization", "immunizations", "patient"),
    ("QuestionnaireResponse", "responses", "subject"),
]


def patient_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's non-null postal codes in address order."""
    p = read_table(spark, data_dir, "patients")
    codes = F.coalesce(F.array_compact(F.col("address.postalCode")), F.array().cast("array<string>"))
    return p.select("id", codes.alias("postal_codes"))


def patients_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients counted by the country of their first address that has one."""
    p = read_table(spark, data_dir, "patients")
    return p.groupBy(first_present(F.col("address.country")).alias("country")).agg(
        F.count(F.lit(1)).alias("patients")
    )


def patients_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients counted per gender value as stored."""
    return read_table(spark, data_dir, "patients").groupBy("gender").agg(F.count(F.lit(1)).alias("patients"))


def first_patients_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five patients with the smallest ids, in id order (a top-k sort)."""
    return read_table(spark, data_dir, "patients").select("id", "gender", "birthDate").orderBy("id").limit(5)


def any_five_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five patients (the first rows a scan yields)."""
    return read_table(spark, data_dir, "patients").select("id", "gender", "birthDate").limit(5)


def resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every resource table."""
    out = None
    for rtype, name in RESOURCE_TABLES.items():
        c = read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(rtype).alias("resource_type"), "rows"
        )
        out = c if out is None else out.unionByName(c)
    return out


def patient_condition_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's distinct condition codes (sorted) and condition count.

    Codes are deduplicated per (patient, code) before they are gathered, so a
    patient's list is bounded by the code vocabulary, not by its row count.
    """
    patients = read_table(spark, data_dir, "patients").select("id")
    cond = read_conditions(spark, data_dir).select(
        patient_key(F.col("subject.reference")).alias("patient_id"), F.col("code.coding.code").alias("codes")
    ).where(F.col("patient_id").isNotNull())
    counts = cond.groupBy("patient_id").agg(F.count(F.lit(1)).alias("conditions"))
    codes = (
        cond.select("patient_id", F.explode("codes").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
        .groupBy("patient_id")
        .agg(F.array_sort(F.collect_list("code")).alias("codes"))
        .withColumnRenamed("patient_id", "_pid")
    )
    return (
        patients.join(counts, patients.id == counts.patient_id, "left")
        .join(codes, patients.id == codes._pid, "left")
        .select(
            "id",
            F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes"),
            F.coalesce(F.col("conditions"), F.lit(0)).cast("bigint").alias("conditions"),
        )
    )


def child_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """(resource_type, reference) of every child row linking to a patient."""
    out = None
    for rtype, table, link in PATIENT_LINKS:
        refs = read_table(spark, data_dir, table).select(
            F.lit(rtype).alias("resource_type"), F.col(f"{link}.reference").alias("reference")
        )
        out = refs if out is None else out.unionByName(refs)
    return out


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null patient references that name no patient, counted per type.

    References are counted per (type, reference) first (a partial aggregate,
    so one hot reference collapses map-side), and only the distinct
    references are checked against the patient ids.
    """
    ids = read_table(spark, data_dir, "patients").select(F.col("id").alias("_pid"))
    counted = (
        child_references(spark, data_dir)
        .where(F.col("reference").isNotNull())
        .groupBy("resource_type", "reference")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_key", patient_key(F.col("reference")))
    )
    return counted.join(ids, counted._key == ids._pid, "left_anti").select("resource_type", "reference", "rows")


def observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per known patient id: (patient_id, observations)."""
    per = (
        read_observations(spark, data_dir)
        .select(patient_key(F.col("subject.reference")).alias("patient_id"))
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    return known_patient_rows(per, read_table(spark, data_dir, "patients"))


def top_observed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patients with the most observations (ties: smaller id)."""
    return observation_counts(spark, data_dir).orderBy(F.desc("observations"), F.asc("patient_id")).limit(10)


def approx_patients_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients with observations per three-character area."""
    areas = (
        read_table(spark, data_dir, "patients")
        .select("id", area_code(first_present(F.col("address.postalCode"))).alias("area_code"))
        .where(F.col("area_code").isNotNull())
    )
    observed = (
        read_observations(spark, data_dir)
        .select(patient_key(F.col("subject.reference")).alias("patient_id"))
        .where(F.col("patient_id").isNotNull())
        .distinct()
    )
    joined = areas.join(observed, areas.id == observed.patient_id)
    return joined.groupBy("area_code").agg(
        F.approx_count_distinct("patient_id", 0.01).cast("bigint").alias("patients_estimate")
    )


def responses_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each questionnaire response with the patient it is about (if any)."""
    r = read_table(spark, data_dir, "responses").select(
        "id", F.col("subject.reference").alias("subject"), patient_key(F.col("subject.reference")).alias("_key")
    )
    p = read_table(spark, data_dir, "patients").select(F.col("id").alias("_key"), F.col("id").alias("patient_id"), "gender", "birthDate")
    return spread_left_join(r, p, "_key").select("id", "subject", "patient_id", "gender", "birthDate")


def responses_by_questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per questionnaire value, and whether the form is known."""
    counts = read_table(spark, data_dir, "responses").groupBy("questionnaire").agg(
        F.count(F.lit(1)).alias("responses")
    )
    urls = read_table(spark, data_dir, "questionnaires").select(F.col("url").alias("_url")).where(
        F.col("_url").isNotNull()
    ).distinct()
    return counts.join(urls, counts.questionnaire == urls._url, "left").select(
        "questionnaire", "responses", F.col("_url").isNotNull().alias("known")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_KEY = "nullif(regexp_extract(trim({ref}), '^(?:.*/)?Patient/([^/]+)(?:/_history/[^/]+)?$', 1), '')"
_FIRST = "list_filter([a.{f} FOR a IN coalesce(address, [])], lambda x: x IS NOT NULL)[1]"

PATIENT_POSTAL_CODES_SQL = """SELECT id,
  list_filter([a.postalCode FOR a IN coalesce(address, [])], lambda x: x IS NOT NULL) AS postal_codes
FROM patients"""

PATIENTS_BY_COUNTRY_SQL = f"""SELECT {_FIRST.format(f='country')} AS country, count(*) AS patients
FROM patients GROUP BY 1"""

PATIENTS_BY_GENDER_SQL = "SELECT gender, count(*) AS patients FROM patients GROUP BY 1"

FIRST_PATIENTS_BY_ID_SQL = "SELECT id, gender, birthDate FROM patients ORDER BY id LIMIT 5"

RESOURCE_COUNTS_SQL = """SELECT 'Patient' AS resource_type, count(*) AS rows FROM patients
UNION ALL SELECT 'Condition', count(*) FROM conditions
UNION ALL SELECT 'Observation', count(*) FROM observations
UNION ALL SELECT 'Immunization', count(*) FROM immunizations
UNION ALL SELECT 'Questionnaire', count(*) FROM questionnaires
UNION ALL SELECT 'QuestionnaireResponse', count(*) FROM responses"""

PATIENT_CONDITION_CODES_SQL = f"""WITH c AS (
  SELECT {_KEY.format(ref='subject.reference')} AS pid, code.coding AS coding FROM conditions),
codes AS (SELECT pid, list_sort(list_distinct(list_filter(flatten(list([x.code FOR x IN coalesce(coding, [])])),
                                                       lambda v: v IS NOT NULL))) AS codes,
                 count(*) AS n
          FROM c GROUP BY pid)
SELECT p.id, coalesce(codes.codes, []) AS codes, coalesce(codes.n, 0) AS conditions
FROM patients p LEFT JOIN codes ON codes.pid = p.id"""

_CHILD_REFS_SQL = """SELECT 'Condition' AS resource_type, subject.reference AS reference FROM conditions
  UNION ALL SELECT 'Observation', subject.reference FROM observations
  UNION ALL SELECT 'Immunization', patient.reference FROM immunizations
  UNION ALL SELECT 'QuestionnaireResponse', subject.reference FROM responses"""

ORPHAN_REFERENCES_SQL = f"""SELECT resource_type, reference, count(*) AS rows FROM ({_CHILD_REFS_SQL}) r
WHERE reference IS NOT NULL
  AND coalesce({_KEY.format(ref='reference')} NOT IN (SELECT id FROM patients), true)
GROUP BY 1, 2"""

_OBS_COUNTS_SQL = f"""SELECT {_KEY.format(ref='subject.reference')} AS patient_id, count(*) AS observations
FROM observations
WHERE {_KEY.format(ref='subject.reference')} IN (SELECT id FROM patients) GROUP BY 1"""

TOP_OBSERVED_PATIENTS_SQL = f"""SELECT * FROM ({_OBS_COUNTS_SQL}) c
ORDER BY observations DESC, patient_id ASC LIMIT 10"""

RESPONSES_WITH_PATIENT_SQL = f"""SELECT r.id, r.subject.reference AS subject, p.id AS patient_id, p.gender, p.birthDate
FROM responses r LEFT JOIN patients p ON p.id = {_KEY.format(ref='r.subject.reference')}"""

RESPONSES_BY_QUESTIONNAIRE_SQL = """SELECT questionnaire, count(*) AS responses,
  coalesce(questionnaire IN (SELECT url FROM questionnaires WHERE url IS NOT NULL), false) AS known
FROM responses GROUP BY 1"""

# Exact counts that the estimate approximates.
PATIENTS_BY_AREA_EXACT_SQL = f"""SELECT substring({_FIRST.format(f='postalCode')}, 1, 3) AS area_code,
       count(*) AS patients_estimate
FROM patients
WHERE {_FIRST.format(f='postalCode')} IS NOT NULL
  AND id IN (SELECT {_KEY.format(ref='subject.reference')} FROM observations)
GROUP BY 1"""
