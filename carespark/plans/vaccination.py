"""COVID-19 vaccination: who has it in each area, and the risk factors known on the day of the first dose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.codings import coding_keys
from carespark.functions.collections import first_present
from carespark.functions.references import patient_key
from carespark.operators.terminology import matching_codings, value_set
from carespark.plans.risk import COVID_VACCINES, FLAG_LABELS, area_code, findings, score
from carespark.schemas import CODING_KEYS_ONLY, IMMUNIZATION_FLAGS_READ, PATIENT_VIEW_READ, REFERENCE
from carespark.sources.tables import read_table


def risk_at_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk flags and score of each vaccinated patient from records dated up to the first COVID-19 vaccination.

    A flag is set on that day when the patient's earliest such record is not
    later.  So only the earliest day of each kind of record is kept, formed
    within each task first, and no record is joined with another.
    """
    coded = f"subject {REFERENCE}, code {CODING_KEYS_ONLY}"
    found = findings(
        read_table(spark, data_dir, "conditions", f"{coded}, onsetDateTime string"),
        read_table(spark, data_dir, "observations", f"{coded}, valueQuantity struct<value:decimal(32,6),code:string>, effectiveDateTime string"),
        read_table(spark, data_dir, "immunizations", f"{IMMUNIZATION_FLAGS_READ}, occurrenceDateTime string"),
        *(read_table(spark, data_dir, n) for n in ("concept_edges", "valueset_members", "unit_factors")),
        dated=True,
    )
    earliest = [F.min(F.when(F.col("label") == label, F.col("day"))).alias(flag) for flag, label in FLAG_LABELS.items()]
    first = found.where("patient_id is not null and day is not null").groupBy("patient_id").agg(*earliest)
    first = first.where("isCovidVaccinated is not null").withColumnRenamed("isCovidVaccinated", "vaccinated_on")
    flags = [F.coalesce(F.col(f) <= F.col("vaccinated_on"), F.lit(False)).alias(f) for f in ("hasHD", "hasCKD", "hasBMIOver30")]
    patients = read_table(spark, data_dir, "patients").select("id")
    return score(patients.join(first, patients.id == first.patient_id).select("id", "vaccinated_on", *flags))


def immunization_coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of each US area, and how many and what share of them have a COVID-19 vaccination."""
    patients = read_table(spark, data_dir, "patients", PATIENT_VIEW_READ).select(
        "id", first_present(F.col("address.country")).alias("country"), area_code(first_present(F.col("address.postalCode"))).alias("area_code")
    ).where("country = 'US' and area_code is not null")
    immunizations = read_table(spark, data_dir, "immunizations", IMMUNIZATION_FLAGS_READ).select(
        patient_key(F.col("patient.reference")).alias("patient_id"), coding_keys("vaccineCode").alias("coding")
    )
    vaccines = value_set(read_table(spark, data_dir, "valueset_members"), COVID_VACCINES)
    vaccinated = matching_codings(immunizations, F.col("coding"), vaccines, ["patient_id"]).select("patient_id").distinct()
    areas = patients.join(vaccinated, patients.id == vaccinated.patient_id, "left").groupBy("area_code").agg(
        F.count(F.lit(1)).alias("patients"), F.count("patient_id").alias("vaccinated")
    )
    return areas.withColumn("coverage", F.col("vaccinated") / F.col("patients"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_KEY = "nullif(regexp_extract(trim({ref}), '^(?:.*/)?Patient/([^/]+)(?:/_history/[^/]+)?$', 1), '')"
_DAY = r"CASE WHEN regexp_matches(substring({date}, 1, 10), '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN TRY_CAST(substring({date}, 1, 10) AS DATE) END"

RISK_AT_VACCINATION_SQL = f"""WITH RECURSIVE below(system, code, target) AS (
  SELECT * FROM (VALUES ('http://snomed.info/sct', '56265001', 'HD'), ('http://snomed.info/sct', '709044004', 'CKD'),
                        ('http://loinc.org', '39156-5', 'BMI')) t
  UNION SELECT e.system, e.child, b.target FROM below b JOIN concept_edges e ON e.system = b.system AND e.parent = b.code),
vaccinated AS (
  SELECT {_KEY.format(ref='patient.reference')} AS id, min({_DAY.format(date='occurrenceDateTime')}) AS on_day
  FROM (SELECT *, unnest(vaccineCode.coding) AS c FROM immunizations) i
  JOIN valueset_members m ON m.url = '{COVID_VACCINES}' AND m.system = c.system AND m.code = c.code GROUP BY 1),
records AS (
  SELECT {_KEY.format(ref='subject.reference')} AS id, b.target, {_DAY.format(date='onsetDateTime')} AS day
  FROM (SELECT *, unnest(code.coding) AS c FROM conditions) x JOIN below b ON b.target <> 'BMI' AND b.system = c.system AND b.code = c.code
  UNION ALL
  SELECT {_KEY.format(ref='subject.reference')}, 'BMI', {_DAY.format(date='effectiveDateTime')}
  FROM (SELECT *, unnest(code.coding) AS c FROM observations) o JOIN below b ON b.target = 'BMI' AND b.system = c.system AND b.code = c.code
  JOIN unit_factors u ON u.code = o.valueQuantity.code AND u.canonical_code = 'g/m2'
  WHERE abs(o.valueQuantity.value) < 1e12 AND TRY_CAST(o.valueQuantity.value AS DECIMAL(18,6)) * u.factor > 30000),
flags AS (
  SELECT v.id, v.on_day, coalesce(bool_or(r.target = 'HD'), false) AS hd, coalesce(bool_or(r.target = 'CKD'), false) AS ckd,
         coalesce(bool_or(r.target = 'BMI'), false) AS bmi
  FROM vaccinated v LEFT JOIN records r ON r.id = v.id AND r.day <= v.on_day GROUP BY 1, 2)
SELECT id, on_day, hd, ckd, bmi, CAST(bmi AS INT) + 3 * CAST(ckd AS INT) + 2 * CAST(hd AS INT)
FROM flags WHERE on_day IS NOT NULL AND id IN (SELECT id FROM patients)"""

IMMUNIZATION_COVERAGE_BY_AREA_SQL = f"""WITH p AS (
  SELECT id, list_filter([a.country FOR a IN coalesce(address, [])], lambda x: x IS NOT NULL)[1] AS country,
         substring(list_filter([a.postalCode FOR a IN coalesce(address, [])], lambda x: x IS NOT NULL)[1], 1, 3) AS area_code
  FROM patients),
v AS (SELECT DISTINCT {_KEY.format(ref='patient.reference')} AS id
      FROM (SELECT *, unnest(vaccineCode.coding) AS c FROM immunizations) i
      JOIN valueset_members m ON m.url = '{COVID_VACCINES}' AND m.system = c.system AND m.code = c.code)
SELECT area_code, count(*) AS patients, count(v.id) AS vaccinated, count(v.id) / count(*) AS coverage
FROM p LEFT JOIN v ON v.id = p.id WHERE country = 'US' AND area_code IS NOT NULL GROUP BY 1"""
