"""Terminology predicates called from Spark SQL.

Registers SQL functions for heart disease and chronic kidney disease
subsumption and COVID-19 vaccine value-set membership, then flags every
condition and immunization with them in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.functions.terminology import register_member_of, register_subsumed_by
from carespark.plans.risk import COVID_VACCINES, HEART_DISEASE, KIDNEY_DISEASE
from carespark.sources.tables import read_table

FLAGS_BY_SQL = """
SELECT 'Condition' AS resource_type, id,
       subsumed_by_heart_disease(code.coding) AS heart_disease,
       subsumed_by_kidney_disease(code.coding) AS kidney_disease,
       false AS covid_vaccine
FROM {conditions}
UNION ALL
SELECT 'Immunization', id, false, false, member_of_covid_vaccines(vaccineCode.coding)
FROM {immunizations}"""


def register_risk_functions(spark: SparkSession, edges: DataFrame, members: DataFrame) -> None:
    """Register the risk view's terminology tests as SQL functions."""
    register_subsumed_by(spark, "subsumed_by_heart_disease", edges, HEART_DISEASE)
    register_subsumed_by(spark, "subsumed_by_kidney_disease", edges, KIDNEY_DISEASE)
    register_member_of(spark, "member_of_covid_vaccines", members, COVID_VACCINES)


def sql_terminology_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions and immunizations flagged through SQL terminology functions."""
    register_risk_functions(
        spark, read_table(spark, data_dir, "concept_edges"), read_table(spark, data_dir, "valueset_members")
    )
    read_table(spark, data_dir, "conditions").createOrReplaceTempView("terminology_conditions")
    read_table(spark, data_dir, "immunizations").createOrReplaceTempView("terminology_immunizations")
    return spark.sql(FLAGS_BY_SQL.format(conditions="terminology_conditions", immunizations="terminology_immunizations"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _below(name: str, code: str) -> str:
    return f"""{name}(system, code) AS (
  SELECT 'http://snomed.info/sct', '{code}'
  UNION
  SELECT e.system, e.child FROM {name} b JOIN concept_edges e ON e.system = b.system AND e.parent = b.code)"""


def _has(alias: str, table: str, column: str) -> str:
    return f"""EXISTS (SELECT 1 FROM (SELECT unnest(x.{column}.coding) AS cd) u JOIN {table} t
              ON t.system = u.cd.system AND t.code = u.cd.code)"""


TERMINOLOGY_FLAGS_SQL = f"""WITH RECURSIVE {_below('hd', '56265001')}, {_below('ckd', '709044004')},
vax AS (SELECT system, code FROM valueset_members WHERE url = '{COVID_VACCINES}')
SELECT 'Condition' AS resource_type, x.id, {_has('x', 'hd', 'code')} AS heart_disease,
       {_has('x', 'ckd', 'code')} AS kidney_disease, false AS covid_vaccine
FROM conditions x
UNION ALL
SELECT 'Immunization', x.id, false, false, {_has('x', 'vax', 'vaccineCode')} FROM immunizations x"""
