"""COVID-19 risk view and the analyses built on it.

The risk view has one row per patient with four flags: heart disease and
chronic kidney disease (a condition coded at or below SNOMED 56265001 or
709044004), a BMI over 30 kg/m2 (an observation coded at or below LOINC
39156-5 whose value, converted to g/m2, exceeds 30000) and COVID-19
vaccination (an immunization coding in the COVID-19 vaccine value set).

Plan: terminology targets are expanded once (a small, size-checked lookup),
each child table is scanned once with its matches turned into boolean rows,
the three child streams are unioned and OR-ed per patient in one partial
aggregate, and the patient table is left-joined to that aggregate.  That is
one shuffle of pre-aggregated child rows plus the join shuffle of patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.codings import coding_keys

from carespark.functions.codings import LOINC, SNOMED
from carespark.functions.collections import first_present, item_at
from carespark.functions.dates import calendar_day
from carespark.functions.references import patient_key, register_patient_key
from carespark.operators.joins import small_side
from carespark.operators.quantities import canonicalize, exceeds, in_range
from carespark.operators.reverse import attach_flags, flags_by_patient
from carespark.operators.terminology import Concept, at_or_below, matching_codings, value_set
from carespark.schemas import (
    CONDITION_FLAGS_READ,
    IMMUNIZATION_FLAGS_READ,
    OBSERVATION_FLAGS_READ,
    PATIENT_VIEW_READ,
)
from carespark.sources.tables import read_table

HEART_DISEASE = Concept(SNOMED, "56265001", "HD")
KIDNEY_DISEASE = Concept(SNOMED, "709044004", "CKD")
BODY_MASS_INDEX = Concept(LOINC, "39156-5", "BMI")
COVID_VACCINES = "https://terminology.example.org/fhir/ValueSet/covid-19-vaccines"

FLAGS = ["hasHD", "hasCKD", "hasBMIOver30", "isCovidVaccinated"]
VIEW_COLUMNS = ["id", "gender", "birthDate", "postalCode", *FLAGS]

# BMI threshold of the view: 30 kg/m2 expressed in the canonical unit g/m2.
BMI_CANONICAL_UNIT = "g/m2"
BMI_CANONICAL_THRESHOLD = 30000


def findings(
    conditions: DataFrame,
    observations: DataFrame,
    immunizations: DataFrame,
    concept_edges: DataFrame,
    valueset_members: DataFrame,
    unit_factors: DataFrame | None,
    compare_units: bool = True,
    dated: bool = False,
) -> DataFrame:
    """``patient_id`` and ``label`` (HD, CKD, BMI or VAX) of every record that sets a risk flag.

    With ``compare_units`` the BMI test converts the quantity to g/m2; without
    it the raw number is compared with 30 whatever the unit.  With ``dated``,
    ``day`` is the record's calendar day as written.
    """
    targets, n_targets = at_or_below(concept_edges, [HEART_DISEASE, KIDNEY_DISEASE, BODY_MASS_INDEX])
    keep = ["patient_id", "day"] if dated else ["patient_id"]

    def coded(rows: DataFrame, link: str, concept: str, date: str, *more) -> DataFrame:
        day = [calendar_day(F.col(date)).alias("day")] if dated else []
        return rows.select(patient_key(F.col(f"{link}.reference")).alias("patient_id"), *day, coding_keys(concept).alias("coding"), *more)

    cond_hits = matching_codings(
        coded(conditions, "subject", "code", "onsetDateTime"), F.col("coding"), targets.where(F.col("label").isin("HD", "CKD")), keep, n_targets
    )
    quantity = F.struct(F.col("valueQuantity.value").alias("value"), F.col("valueQuantity.code").alias("code")).alias("q")
    obs, value = coded(observations, "subject", "code", "effectiveDateTime", quantity), F.col("q.value")
    if compare_units:
        obs = canonicalize(obs.where(value.isNotNull() & in_range(value)), "q", unit_factors, prefix="canon")
        obs = obs.where(F.coalesce(exceeds(F.col("canon_code"), F.col("canon_value"), BMI_CANONICAL_UNIT, BMI_CANONICAL_THRESHOLD), F.lit(False)))
    else:
        obs = obs.where(value > F.lit(30))
    obs_hits = matching_codings(obs, F.col("coding"), targets.where(F.col("label") == "BMI"), keep, n_targets)
    imm_hits = matching_codings(
        coded(immunizations, "patient", "vaccineCode", "occurrenceDateTime"), F.col("coding"), value_set(valueset_members, COVID_VACCINES, "VAX"), keep
    )
    return cond_hits.unionByName(obs_hits).unionByName(imm_hits)


# The label behind each flag of the view.
FLAG_LABELS = {"hasHD": "HD", "hasCKD": "CKD", "hasBMIOver30": "BMI", "isCovidVaccinated": "VAX"}


def risk_flags(
    conditions: DataFrame,
    observations: DataFrame,
    immunizations: DataFrame,
    concept_edges: DataFrame,
    valueset_members: DataFrame,
    unit_factors: DataFrame | None,
    compare_units: bool = True,
) -> DataFrame:
    """Per-patient risk flags, one row per patient key having any match; see :func:`findings`."""
    found = findings(conditions, observations, immunizations, concept_edges, valueset_members, unit_factors, compare_units)
    rows = found.select("patient_id", *[(F.col("label") == label).alias(flag) for flag, label in FLAG_LABELS.items()])
    return flags_by_patient(rows, FLAGS)


def build_risk_view(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    immunizations: DataFrame,
    concept_edges: DataFrame,
    valueset_members: DataFrame,
    unit_factors: DataFrame,
) -> DataFrame:
    """The US risk view: first postal code present, BMI compared in units."""
    us = patients.select(
        "id", "gender", "birthDate",
        first_present(F.col("address.postalCode")).alias("postalCode"),
        first_present(F.col("address.country")).alias("_country"),
    ).where(F.col("_country") == F.lit("US")).drop("_country")
    flags = risk_flags(conditions, observations, immunizations, concept_edges, valueset_members, unit_factors)
    return attach_flags(us, flags, FLAGS).select(*VIEW_COLUMNS)


def build_risk_view_raw(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    immunizations: DataFrame,
    concept_edges: DataFrame,
    valueset_members: DataFrame,
) -> DataFrame:
    """SQL-style twin: every patient, postal code of address 0, raw BMI number."""
    everyone = patients.select(
        "id", "gender", "birthDate", item_at(F.col("address"), 0).getField("postalCode").alias("postalCode")
    )
    flags = risk_flags(
        conditions, observations, immunizations, concept_edges, valueset_members, None, compare_units=False
    )
    return attach_flags(everyone, flags, FLAGS).select(*VIEW_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["concept_edges", "valueset_members", "unit_factors"]
    tables = {n: read_table(spark, data_dir, n) for n in names}
    tables["patients"] = read_table(spark, data_dir, "patients", PATIENT_VIEW_READ)
    tables["conditions"] = read_table(spark, data_dir, "conditions", CONDITION_FLAGS_READ)
    tables["observations"] = read_table(spark, data_dir, "observations", OBSERVATION_FLAGS_READ)
    tables["immunizations"] = read_table(spark, data_dir, "immunizations", IMMUNIZATION_FLAGS_READ)
    return tables


def covid_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per US patient with the four COVID-19 risk flags."""
    return build_risk_view(**_inputs(spark, data_dir))


# The risk view in Spark SQL.  Each child table is read once and joined with the
# codes that count, whose bits say what they show; a patient's bits are combined
# before the one join with the patients.
RISK_VIEW_SPARK_SQL = """
WITH coded AS (
  SELECT patient_key(subject.reference) AS patient, 3 AS allowed, explode(code.coding) AS c FROM {conditions}
  UNION ALL
  SELECT patient_key(subject.reference), 4, explode(code.coding) FROM {observations} WHERE valueQuantity.value > 30
  UNION ALL
  SELECT patient_key(patient.reference), 8, explode(vaccineCode.coding) FROM {immunizations}
),
known AS (
  SELECT patient, bit_or(allowed & bits) AS bits
  FROM coded JOIN {codes} k ON c.system = k.system AND c.code = k.code GROUP BY patient
)
SELECT id, gender, birthDate, get(address, 0).postalCode AS postalCode,
       coalesce(bits & 1 > 0, false) AS hasHD,
       coalesce(bits & 2 > 0, false) AS hasCKD,
       coalesce(bits & 4 > 0, false) AS hasBMIOver30,
       coalesce(bits & 8 > 0, false) AS isCovidVaccinated
FROM {patients} LEFT JOIN known ON id = patient
"""


def finding_codes(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Every code that sets a risk flag: (system, code, bits), with one bit for each flag of the view in order."""
    targets, _ = at_or_below(edges, [HEART_DISEASE, KIDNEY_DISEASE, BODY_MASS_INDEX])
    codes = targets.unionByName(value_set(members, COVID_VACCINES, "VAX"))
    bit = F.lit(0)
    for place, label in enumerate(FLAG_LABELS.values()):
        bit = F.when(F.col("label") == label, F.lit(1 << place)).otherwise(bit)
    return small_side(codes.groupBy("system", "code").agg(F.bit_or(bit).alias("bits")))


def covid_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twin of the risk view in Spark SQL: every patient, postal code of
    address 0, BMI compared as a raw number."""
    t = _inputs(spark, data_dir)
    register_patient_key(spark)
    t["codes"] = finding_codes(t["concept_edges"], t["valueset_members"])
    names = {}
    for name in ["patients", "conditions", "observations", "immunizations", "codes"]:
        names[name] = f"risk_sql_{name}"
        t[name].createOrReplaceTempView(names[name])
    return spark.sql(RISK_VIEW_SPARK_SQL.format(**names))


def score(view: DataFrame) -> DataFrame:
    """Risk score BMI + 3 x CKD + 2 x HD (true 1, false 0), 0 to 6."""
    return view.withColumn(
        "risk_score",
        (
            F.col("hasBMIOver30").cast("int")
            + F.lit(3) * F.col("hasCKD").cast("int")
            + F.lit(2) * F.col("hasHD").cast("int")
        ).cast("int"),
    )


def unvaccinated_with_postal_code(view: DataFrame) -> DataFrame:
    return view.where(~F.col("isCovidVaccinated") & F.col("postalCode").isNotNull())


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of each unvaccinated US patient with a postal code (postal code kept whole)."""
    view = covid_view(spark, data_dir)
    return score(unvaccinated_with_postal_code(view)).select(
        F.col("postalCode").alias("area_code"), "risk_score"
    )


def area_code(postal_code):
    """First three characters of a postal code, as stored."""
    return F.substring(postal_code, 1, 3)


def risk_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unvaccinated US patients counted by three-character area and score."""
    view = covid_view(spark, data_dir)
    return (
        score(unvaccinated_with_postal_code(view))
        .groupBy(area_code(F.col("postalCode")).alias("area_code"), "risk_score")
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def vaccination_by_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """US patients of the risk view counted by risk score and vaccination."""
    return (
        score(covid_view(spark, data_dir))
        .groupBy("risk_score", F.col("isCovidVaccinated").alias("vaccinated"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def area_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per three-character area: patients, vaccinated, flag counts, high risk."""
    view = score(covid_view(spark, data_dir)).where(F.col("postalCode").isNotNull())

    def count_if(cond):
        return F.count_if(cond).cast("bigint")

    return view.groupBy(area_code(F.col("postalCode")).alias("area_code")).agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(F.col("isCovidVaccinated")).alias("vaccinated"),
        count_if(F.col("hasHD")).alias("with_hd"),
        count_if(F.col("hasCKD")).alias("with_ckd"),
        count_if(F.col("hasBMIOver30")).alias("with_bmi"),
        count_if(~F.col("isCovidVaccinated") & (F.col("risk_score") >= 3)).alias("high_risk"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, computed
# straight from the flat tables.  Used by the test suite.

PATIENT_KEY_SQL = (
    "nullif(regexp_extract(trim({ref}), '^(?:.*/)?Patient/([^/]+)(?:/_history/[^/]+)?$', 1), '')"
)

_TARGETS_SQL = """
below(system, code, target) AS (
  SELECT * FROM (VALUES ('http://snomed.info/sct', '56265001', 'HD'),
                        ('http://snomed.info/sct', '709044004', 'CKD'),
                        ('http://loinc.org', '39156-5', 'BMI')) t(system, code, target)
  UNION
  SELECT e.system, e.child, b.target
  FROM below b JOIN concept_edges e ON e.system = b.system AND e.parent = b.code
)"""


def _flag_ctes(bmi_in_units: bool) -> str:
    bmi_test = (
        "JOIN unit_factors u ON u.code = q.code "
        "WHERE abs(q.value) < 1e12 AND u.canonical_code = 'g/m2' "
        "AND TRY_CAST(q.value AS DECIMAL(18,6)) * u.factor > 30000"
        if bmi_in_units
        else "WHERE q.value > 30"
    )
    return f"""WITH RECURSIVE {_TARGETS_SQL.strip()},
cc AS (SELECT subject.reference AS ref, unnest(code.coding) AS cd FROM conditions),
cond AS (SELECT DISTINCT {PATIENT_KEY_SQL.format(ref='ref')} AS pid, b.target
         FROM cc JOIN below b ON b.system = cd.system AND b.code = cd.code),
oc AS (SELECT subject.reference AS ref, valueQuantity AS q, unnest(code.coding) AS cd FROM observations),
bmi AS (SELECT DISTINCT {PATIENT_KEY_SQL.format(ref='ref')} AS pid
        FROM oc JOIN below b ON b.target = 'BMI' AND b.system = cd.system AND b.code = cd.code
        {bmi_test}),
ic AS (SELECT patient.reference AS ref, unnest(vaccineCode.coding) AS cd FROM immunizations),
vax AS (SELECT DISTINCT {PATIENT_KEY_SQL.format(ref='ref')} AS pid
        FROM ic JOIN valueset_members m
          ON m.url = 'https://terminology.example.org/fhir/ValueSet/covid-19-vaccines'
         AND m.system = cd.system AND m.code = cd.code)"""


_FLAG_COLUMNS_SQL = """
  coalesce(p.id IN (SELECT pid FROM cond WHERE target = 'HD' AND pid IS NOT NULL), false) AS hasHD,
  coalesce(p.id IN (SELECT pid FROM cond WHERE target = 'CKD' AND pid IS NOT NULL), false) AS hasCKD,
  coalesce(p.id IN (SELECT pid FROM bmi WHERE pid IS NOT NULL), false) AS hasBMIOver30,
  coalesce(p.id IN (SELECT pid FROM vax WHERE pid IS NOT NULL), false) AS isCovidVaccinated"""

US_RISK_VIEW_SQL = f"""{_flag_ctes(True)},
pat AS (
  SELECT id, gender, birthDate,
         list_filter([a.postalCode FOR a IN coalesce(address, [])], lambda x: x IS NOT NULL)[1] AS postalCode,
         list_filter([a.country FOR a IN coalesce(address, [])], lambda x: x IS NOT NULL)[1] AS country
  FROM patients)
SELECT p.id, p.gender, p.birthDate, p.postalCode,{_FLAG_COLUMNS_SQL}
FROM pat p WHERE p.country = 'US'"""

ALL_PATIENTS_RISK_VIEW_SQL = f"""{_flag_ctes(False)},
pat AS (SELECT id, gender, birthDate, CASE WHEN len(address) > 0 THEN address[1].postalCode END AS postalCode
        FROM patients)
SELECT p.id, p.gender, p.birthDate, p.postalCode,{_FLAG_COLUMNS_SQL}
FROM pat p"""

_SCORE_SQL = "CAST(hasBMIOver30 AS INT) + 3 * CAST(hasCKD AS INT) + 2 * CAST(hasHD AS INT)"

RISK_SCORES_SQL = f"""SELECT postalCode AS area_code, CAST({_SCORE_SQL} AS INT) AS risk_score
FROM ({US_RISK_VIEW_SQL}) v
WHERE NOT isCovidVaccinated AND postalCode IS NOT NULL"""

RISK_BY_AREA_SQL = f"""SELECT substring(postalCode, 1, 3) AS area_code, CAST({_SCORE_SQL} AS INT) AS risk_score,
       count(*) AS patients
FROM ({US_RISK_VIEW_SQL}) v
WHERE NOT isCovidVaccinated AND postalCode IS NOT NULL
GROUP BY 1, 2"""

AREA_RISK_SUMMARY_SQL = f"""SELECT substring(postalCode, 1, 3) AS area_code, count(*) AS patients,
       count(*) FILTER (WHERE isCovidVaccinated) AS vaccinated,
       count(*) FILTER (WHERE hasHD) AS with_hd,
       count(*) FILTER (WHERE hasCKD) AS with_ckd,
       count(*) FILTER (WHERE hasBMIOver30) AS with_bmi,
       count(*) FILTER (WHERE NOT isCovidVaccinated AND {_SCORE_SQL} >= 3) AS high_risk
FROM ({US_RISK_VIEW_SQL}) v
WHERE postalCode IS NOT NULL
GROUP BY 1"""

VACCINATION_BY_RISK_SCORE_SQL = f"""SELECT CAST({_SCORE_SQL} AS INT) AS risk_score, isCovidVaccinated AS vaccinated,
       count(*) AS patients
FROM ({US_RISK_VIEW_SQL}) v
GROUP BY 1, 2"""
