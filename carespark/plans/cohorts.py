"""Terminology-driven cohorts and hierarchy reports.

Conditions and immunizations are selected by their codings: a coding matches
a concept when it is at or below it in the is-a hierarchy (same system), or
belongs to a value set.  Target expansions are small, size-checked lookups;
the resource tables are scanned once, their codings exploded map-side and
matched with a broadcast join, and only matching rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.codings import SNOMED, coding_keys
from carespark.functions.references import patient_key
from carespark.operators.joins import small_side
from carespark.operators.reverse import known_patient_rows
from carespark.operators.terminology import (
    Concept,
    at_or_above,
    at_or_below,
    at_or_below_frame,
    concept_closure,
    concepts_of,
    edges_of,
    expand_value_sets,
    flag_coded,
    levels_from_roots,
    matching_codings,
    strict_reach,
    value_set,
)
from carespark.plans.risk import COVID_VACCINES, HEART_DISEASE, KIDNEY_DISEASE
from carespark.session import staged
from carespark.sources.tables import read_conditions, read_immunizations, read_table

# Root of the hierarchy whose direct children are the top-level branches.
HIERARCHY_ROOT = "100000001"
# Concept of the "coded at or above" listing.
SUBSUMING_CONCEPT = Concept(SNOMED, "300000017", "TARGET")


def conditions_below(conditions: DataFrame, edges: DataFrame, concept: Concept) -> DataFrame:
    """Conditions with a coding at or below ``concept``: id, reference, text."""
    targets, _ = at_or_below(edges, [concept])
    rows = conditions.select(
        "id", F.col("subject.reference").alias("reference"), F.col("code.text").alias("text"),
        coding_keys("code").alias("coding"),
    )
    return flag_coded(rows, "coding", targets, "found").where("found").drop("found")


def heart_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions coded as heart disease or any of its descendants."""
    return conditions_below(
        read_conditions(spark, data_dir), read_table(spark, data_dir, "concept_edges"), HEART_DISEASE
    )


def kidney_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions coded as chronic kidney disease or any of its descendants."""
    return conditions_below(
        read_conditions(spark, data_dir), read_table(spark, data_dir, "concept_edges"), KIDNEY_DISEASE
    )


def covid_immunizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immunizations with a vaccine coding in the COVID-19 vaccine value set."""
    imm = read_immunizations(spark, data_dir).select(
        "id", F.col("patient.reference").alias("reference"), F.col("vaccineCode.text").alias("text"),
        coding_keys("vaccineCode").alias("coding"),
    )
    members = value_set(read_table(spark, data_dir, "valueset_members"), COVID_VACCINES)
    return flag_coded(imm, "coding", members, "found").where("found").drop("found")


def immunization_member_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every immunization with a flag for COVID-19 value-set membership."""
    imm = read_immunizations(spark, data_dir)
    members = value_set(read_table(spark, data_dir, "valueset_members"), COVID_VACCINES)
    return flag_coded(imm.select("id", coding_keys("vaccineCode").alias("coding")), "coding", members, "is_covid")


def distinct_condition_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject references (as stored) of heart-disease conditions."""
    hd = heart_conditions(spark, data_dir)
    return hd.where(F.col("reference").isNotNull()).select("reference").distinct()


def heart_disease_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with a heart-disease condition, and how many such conditions."""
    patients = read_table(spark, data_dir, "patients")
    hd = heart_conditions(spark, data_dir).withColumn("patient_id", patient_key(F.col("reference")))
    per_patient = hd.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("conditions")
    )
    return known_patient_rows(per_patient, patients)


def conditions_subsuming(spark: SparkSession, data_dir: str, concept: Concept = SUBSUMING_CONCEPT) -> DataFrame:
    """Conditions coded at or above ``concept``; code is the smallest matching code."""
    edges = read_table(spark, data_dir, "concept_edges")
    targets, n = at_or_above(edges, [concept])
    cond = read_conditions(spark, data_dir).select("id", coding_keys("code").alias("coding"))
    exploded = cond.select("id", F.explode("coding").alias("c")).select(
        "id", F.col("c.system").alias("system"), F.col("c.code").alias("code")
    )
    t = small_side(targets.select("system", "code"), n)
    return exploded.join(t, ["system", "code"], "left_semi").groupBy("id").agg(F.min("code").alias("code"))


def valueset_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value set's distinct member codes with one display."""
    return expand_value_sets(read_table(spark, data_dir, "valueset_members"))


def unknown_condition_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SNOMED codes used by conditions that the hierarchy does not know."""
    known = concepts_of(read_table(spark, data_dir, "concept_edges")).where(F.col("system") == SNOMED)
    codes = (
        read_conditions(spark, data_dir)
        .select("id", F.explode(coding_keys("code")).alias("c"))
        .where((F.col("c.system") == SNOMED) & F.col("c.code").isNotNull())
        .select("id", F.col("c.code").alias("code"))
        .distinct()
    )
    unknown = codes.join(small_side(known.select("code")), "code", "left_anti")
    return unknown.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))


def branch_members(edges: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Top-level branches (children of the hierarchy root) and their codes.

    Returns the branches (system, code, label), the codes at or below each
    branch labelled with the branch code, and a bound of the latter's rows.
    """
    branches = (
        edges_of(edges)
        .where((F.col("system") == SNOMED) & (F.col("parent") == HIERARCHY_ROOT))
        .select("system", F.col("child").alias("code"), F.col("child").alias("label"))
        .distinct()
    )
    members, n = at_or_below_frame(edges, branches)
    return branches, members, n


def condition_onset_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions per top-level branch and onset year.

    The year is read from the first four characters of ``onsetDateTime``,
    so partial dates (``1985``, ``1985-07``) count; conditions without an
    onset form the NULL year.  A condition in several branches counts in
    each, once.
    """
    branches, members, n = branch_members(read_table(spark, data_dir, "concept_edges"))
    cond = read_conditions(spark, data_dir).select(
        "id",
        F.substring("onsetDateTime", 1, 4).try_cast("int").alias("onset_year"),
        coding_keys("code").alias("coding"),
    )
    hits = matching_codings(cond, F.col("coding"), members, ["id", "onset_year"], n).distinct()
    return hits.groupBy(F.col("label").alias("branch_code"), "onset_year").agg(
        F.count(F.lit(1)).alias("conditions")
    )


def condition_prevalence_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with a condition in each top-level branch (zeros kept)."""
    edges = read_table(spark, data_dir, "concept_edges")
    branches, members, n = branch_members(edges)
    patients = read_table(spark, data_dir, "patients")
    cond = read_conditions(spark, data_dir).select(
        patient_key(F.col("subject.reference")).alias("patient_id"), coding_keys("code").alias("coding")
    )
    hits = matching_codings(cond, F.col("coding"), members, ["patient_id"], n)
    hits = hits.where(F.col("patient_id").isNotNull()).select("label", "patient_id").distinct()
    hits = known_patient_rows(hits, patients)
    counts = hits.groupBy("label").agg(F.count(F.lit(1)).alias("patients"))
    return (
        small_side(branches.select(F.col("label").alias("branch_code")))
        .join(counts, F.col("branch_code") == counts.label, "left")
        .select("branch_code", F.coalesce(F.col("patients"), F.lit(0)).cast("bigint").alias("patients"))
    )


def concept_closure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ancestor-descendant pairs of the hierarchy, self pairs included."""
    return concept_closure(read_table(spark, data_dir, "concept_edges"))


def concept_descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per concept: number of other codes below it, and its least depth."""
    edges = read_table(spark, data_dir, "concept_edges")
    concepts = concepts_of(edges)
    below = (
        strict_reach(edges, upward=True)
        .where(F.col("origin") != F.col("code"))
        .groupBy("system", "code")
        .agg(F.count(F.lit(1)).alias("descendants"))
    )
    depth = levels_from_roots(edges)
    return (
        concepts.join(below, ["system", "code"], "left")
        .join(depth, ["system", "code"], "left")
        .select(
            "system", "code",
            F.coalesce(F.col("descendants"), F.lit(0)).cast("bigint").alias("descendants"),
            F.col("depth").cast("int").alias("depth"),
        )
    )


def closure_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts that are their own ancestor, with the size of their cycle."""
    reach = strict_reach(read_table(spark, data_dir, "concept_edges"), upward=True)
    on_cycle = reach.where(F.col("origin") == F.col("code")).select("system", "code")
    forward = reach.select("system", F.col("origin").alias("code"), F.col("code").alias("other"))
    backward = reach.select("system", F.col("code").alias("code"), F.col("origin").alias("other"))
    mutual = forward.join(backward, ["system", "code", "other"]).join(on_cycle, ["system", "code"], "left_semi")
    return mutual.groupBy("system", "code").agg(F.count_distinct("other").alias("cycle_size"))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SNOMED codes that patients have together, and how much more often than by chance (lift).

    Patients with the same codes are counted first.  Pairs are then formed
    once for each different set of codes, whose size the vocabulary bounds,
    and their counts added up within each task before they are shuffled.
    """
    patients = read_table(spark, data_dir, "patients").select("id")
    coded = read_conditions(spark, data_dir).select(patient_key(F.col("subject.reference")).alias("patient_id"), F.explode("code.coding").alias("c"))
    codes = F.array_sort(F.collect_set("c.code")).alias("codes")
    sets = coded.where((F.col("c.system") == SNOMED) & F.col("c.code").isNotNull() & F.col("patient_id").isNotNull()).groupBy("patient_id").agg(codes)
    counted = staged(sets.join(patients, sets.patient_id == patients.id, "left_semi").groupBy("codes").agg(F.count(F.lit(1)).alias("n")), "code-sets")
    after = F.transform("codes", lambda a, i: F.transform(F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))))
    pairs = counted.select("n", F.explode(F.flatten(after)).alias("p")).groupBy("p.code_a", "p.code_b").agg(F.sum("n").alias("patients"))
    single = counted.select("n", F.explode("codes").alias("code")).groupBy("code").agg(F.sum("n").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(small_side(single.select(F.col("code").alias(f"code_{side}"), F.col("n").alias(f"patients_{side}"))), f"code_{side}")
    lift = F.col("patients") * F.lit(float(patients.count())) / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return pairs.select("code_a", "code_b", "patients", "patients_a", "patients_b", lift.alias("lift"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_KEY = "nullif(regexp_extract(trim({ref}), '^(?:.*/)?Patient/([^/]+)(?:/_history/[^/]+)?$', 1), '')"


def _below_sql(system: str, code: str) -> str:
    return f"""below(system, code) AS (
  SELECT '{system}', '{code}'
  UNION
  SELECT e.system, e.child FROM below b JOIN concept_edges e ON e.system = b.system AND e.parent = b.code)"""


def _conditions_below_sql(system: str, code: str) -> str:
    return f"""WITH RECURSIVE {_below_sql(system, code)}
SELECT id, subject.reference AS reference, code.text AS text FROM conditions c
WHERE EXISTS (SELECT 1 FROM (SELECT unnest(c.code.coding) AS cd) u JOIN below b
              ON b.system = u.cd.system AND b.code = u.cd.code)"""


HEART_CONDITIONS_SQL = _conditions_below_sql(SNOMED, "56265001")
KIDNEY_CONDITIONS_SQL = _conditions_below_sql(SNOMED, "709044004")

COVID_IMMUNIZATIONS_SQL = f"""SELECT id, patient.reference AS reference, vaccineCode.text AS text FROM immunizations i
WHERE EXISTS (SELECT 1 FROM (SELECT unnest(i.vaccineCode.coding) AS cd) u JOIN valueset_members m
              ON m.url = '{COVID_VACCINES}' AND m.system = u.cd.system AND m.code = u.cd.code)"""

IMMUNIZATION_MEMBER_FLAGS_SQL = f"""SELECT id, EXISTS (SELECT 1 FROM (SELECT unnest(i.vaccineCode.coding) AS cd) u
  JOIN valueset_members m ON m.url = '{COVID_VACCINES}' AND m.system = u.cd.system AND m.code = u.cd.code) AS is_covid
FROM immunizations i"""

DISTINCT_CONDITION_SUBJECTS_SQL = f"""SELECT DISTINCT reference FROM ({HEART_CONDITIONS_SQL}) h
WHERE reference IS NOT NULL"""

HEART_DISEASE_COHORT_SQL = f"""SELECT {_KEY.format(ref='reference')} AS patient_id, count(*) AS conditions
FROM ({HEART_CONDITIONS_SQL}) h
WHERE {_KEY.format(ref='reference')} IN (SELECT id FROM patients)
GROUP BY 1"""

CONDITIONS_SUBSUMING_SQL = f"""WITH RECURSIVE above(system, code) AS (
  SELECT '{SNOMED}', '300000017'
  UNION
  SELECT e.system, e.parent FROM above a JOIN concept_edges e ON e.system = a.system AND e.child = a.code)
SELECT c.id, min(u.cd.code) AS code
FROM (SELECT id, unnest(code.coding) AS cd FROM conditions) u
JOIN conditions c ON c.id = u.id
JOIN above a ON a.system = u.cd.system AND a.code = u.cd.code
GROUP BY c.id"""

VALUESET_EXPAND_SQL = """SELECT url, system, code, min(display) AS display FROM valueset_members GROUP BY 1, 2, 3"""

UNKNOWN_CONDITION_CODES_SQL = f"""WITH codes AS (
  SELECT DISTINCT id, cd.code AS code
  FROM (SELECT id, unnest(code.coding) AS cd FROM conditions)
  WHERE cd.system = '{SNOMED}' AND cd.code IS NOT NULL)
SELECT code, count(*) AS rows FROM codes
WHERE code NOT IN (SELECT child FROM concept_edges WHERE system = '{SNOMED}'
                   UNION SELECT parent FROM concept_edges WHERE system = '{SNOMED}')
GROUP BY code"""

CONDITION_PREVALENCE_BY_BRANCH_SQL = f"""WITH RECURSIVE branches AS (
  SELECT DISTINCT child AS branch FROM concept_edges WHERE system = '{SNOMED}' AND parent = '{HIERARCHY_ROOT}'),
below(branch, code) AS (
  SELECT branch, branch FROM branches
  UNION
  SELECT b.branch, e.child FROM below b JOIN concept_edges e ON e.system = '{SNOMED}' AND e.parent = b.code),
hits AS (
  SELECT DISTINCT b.branch, {_KEY.format(ref='u.ref')} AS pid
  FROM (SELECT subject.reference AS ref, unnest(code.coding) AS cd FROM conditions) u
  JOIN below b ON u.cd.system = '{SNOMED}' AND u.cd.code = b.code
  WHERE {_KEY.format(ref='u.ref')} IN (SELECT id FROM patients))
SELECT br.branch AS branch_code, count(h.pid) AS patients
FROM branches br LEFT JOIN hits h ON h.branch = br.branch
GROUP BY br.branch"""

_EDGES_SQL = "(SELECT DISTINCT system, child, parent FROM concept_edges)"
_CONCEPTS_SQL = f"(SELECT system, child AS code FROM {_EDGES_SQL} UNION SELECT system, parent FROM {_EDGES_SQL})"
_REACH_SQL = f"""reach(system, origin, code) AS (
  SELECT system, child, parent FROM {_EDGES_SQL}
  UNION
  SELECT r.system, r.origin, e.parent FROM reach r JOIN {_EDGES_SQL} e ON e.system = r.system AND e.child = r.code)"""

CONCEPT_CLOSURE_SQL = f"""WITH RECURSIVE {_REACH_SQL}
SELECT system, code AS ancestor, origin AS descendant FROM reach
UNION
SELECT system, code, code FROM {_CONCEPTS_SQL}"""

CONCEPT_DESCENDANT_COUNTS_SQL = f"""WITH RECURSIVE {_REACH_SQL},
roots AS (SELECT system, code FROM {_CONCEPTS_SQL} c
          WHERE NOT EXISTS (SELECT 1 FROM concept_edges e WHERE e.system = c.system AND e.child = c.code)),
down(system, code, depth) AS (
  SELECT system, code, 0 FROM roots
  UNION
  SELECT d.system, e.child, d.depth + 1 FROM down d JOIN {_EDGES_SQL} e ON e.system = d.system AND e.parent = d.code
  WHERE d.depth < (SELECT count(*) FROM concept_edges))
SELECT c.system, c.code,
       (SELECT count(DISTINCT r.origin) FROM reach r
         WHERE r.system = c.system AND r.code = c.code AND r.origin <> c.code) AS descendants,
       CAST((SELECT min(depth) FROM down d WHERE d.system = c.system AND d.code = c.code) AS INT) AS depth
FROM {_CONCEPTS_SQL} c"""

CLOSURE_CYCLES_SQL = f"""WITH RECURSIVE {_REACH_SQL}
SELECT a.system, a.origin AS code, count(DISTINCT a.code) AS cycle_size
FROM reach a JOIN reach b ON b.system = a.system AND b.origin = a.code AND b.code = a.origin
WHERE EXISTS (SELECT 1 FROM reach s WHERE s.system = a.system AND s.origin = a.origin AND s.code = a.origin)
GROUP BY a.system, a.origin"""

CONDITION_ONSET_BY_YEAR_SQL = f"""WITH RECURSIVE branches AS (
  SELECT DISTINCT child AS branch FROM concept_edges WHERE system = '{SNOMED}' AND parent = '{HIERARCHY_ROOT}'),
below(branch, code) AS (
  SELECT branch, branch FROM branches
  UNION
  SELECT b.branch, e.child FROM below b JOIN concept_edges e ON e.system = '{SNOMED}' AND e.parent = b.code),
hits AS (
  SELECT DISTINCT b.branch, u.id, TRY_CAST(substring(u.onset, 1, 4) AS INT) AS onset_year
  FROM (SELECT id, onsetDateTime AS onset, unnest(code.coding) AS cd FROM conditions) u
  JOIN below b ON u.cd.system = '{SNOMED}' AND u.cd.code = b.code)
SELECT branch AS branch_code, onset_year, count(*) AS conditions FROM hits GROUP BY 1, 2"""

COMORBIDITY_PAIRS_SQL = """WITH c AS (
  SELECT DISTINCT nullif(regexp_extract(trim(ref), '^(?:.*/)?Patient/([^/]+)(?:/_history/[^/]+)?$', 1), '') AS id, cd.code AS code
  FROM (SELECT subject.reference AS ref, unnest(code.coding) AS cd FROM conditions)
  WHERE cd.system = 'http://snomed.info/sct' AND cd.code IS NOT NULL),
k AS (SELECT * FROM c WHERE id IN (SELECT id FROM patients)),
n AS (SELECT code, count(*) AS n FROM k GROUP BY 1)
SELECT a.code, b.code, count(*), any_value(na.n), any_value(nb.n),
       count(*) * (SELECT count(*) FROM patients)::DOUBLE / (any_value(na.n) * any_value(nb.n))
FROM k a JOIN k b ON a.id = b.id AND a.code < b.code JOIN n na ON na.code = a.code JOIN n nb ON nb.code = b.code
GROUP BY 1, 2"""
