"""Studies on the risk view: matched controls, and a release that hides who is who."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespark.operators.ordering import numbered_within
from carespark.plans.ingest import run_schema
from carespark.plans.risk import FLAGS, US_RISK_VIEW_SQL, covid_view, score
from carespark.session import fresh_dir
from carespark.sources.catalog import ensure_schema, replace_table

ALIKE = ["gender", "birth_year", "hasHD", "hasCKD", "hasBMIOver30"]


def matched_pairs(view: DataFrame) -> DataFrame:
    """Pair vaccinated patients of a risk view with unvaccinated ones who are alike.

    Alike means the same gender, birth year and risk factors.  Both sides are
    numbered by id and equal numbers meet, so nobody is in two pairs and the
    smaller side is used up.  Patients without gender or birth date have no
    match.
    """
    known = view.where("gender is not null and birthDate is not null").withColumn("birth_year", F.substring("birthDate", 1, 4))
    numbered = numbered_within(known.select("id", "isCovidVaccinated", *ALIKE), [*ALIKE, "isCovidVaccinated"], ["id"])
    side = lambda vaccinated: F.max(F.when(F.col("isCovidVaccinated") == vaccinated, F.col("id")))
    pairs = numbered.groupBy(*ALIKE, "number").agg(side(True).alias("case_id"), side(False).alias("control_id"))
    return score(pairs.where("case_id is not null and control_id is not null")).select("case_id", "control_id", "gender", "birth_year", "risk_score")


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccinated US patients, each with an unvaccinated one of the same gender, birth year and risk factors."""
    return matched_pairs(covid_view(spark, data_dir))


# A released description covers at least this many patients.
SMALLEST_CROWD = 11
_COPIES = 10_000


def released(view: DataFrame, crowd: int = SMALLEST_CROWD) -> DataFrame:
    """Rows of a risk view without ids, coarsened until each hides in a crowd.

    A row keeps its birth year and three-character area if enough rows share
    them and the gender.  Of the others, those with enough company by decade
    and first character of the area are released so, and of the rest those
    with enough by decade alone.  What still stands out is withheld.

    Equal rows are counted first, so the levels are formed on the counts and
    not on patients; the rows are repeated at the end.
    """
    year, area = F.substring("birthDate", 1, 4), F.substring("postalCode", 1, 3)
    counted = view.groupBy("gender", year.alias("year"), area.alias("area"), *FLAGS).agg(F.count("*").alias("rows"))
    counted = counted.withColumns({"decade": F.substring("year", 1, 3), "region": F.substring("area", 1, 1), "level": F.lit(None).cast("int")})
    for level, description in enumerate((["year", "area"], ["decade", "region"], ["decade"]), 1):
        left = F.when(F.col("level").isNull(), F.col("rows"))
        company = F.sum(left).over(Window.partitionBy("gender", *description))
        counted = counted.withColumn("level", F.coalesce("level", F.when(company >= crowd, level)))
    born = F.when(F.col("level") == 1, F.col("year")).otherwise(F.col("decade"))
    shown = F.when(F.col("level") == 1, F.col("area")).when(F.col("level") == 2, F.col("region"))
    groups = counted.where("level is not null").select("gender", born.alias("born"), shown.alias("area_code"), *FLAGS, "rows")
    blocks = groups.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / _COPIES)))).repartition("gender", "born", "area_code", "_block")
    copies = F.least(F.lit(_COPIES), F.col("rows") - F.col("_block") * _COPIES).cast("int")
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("rows", "_block", "_copy")


def deidentified_risk_view(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """The risk view without ids, coarsened so that nobody stands out; saved as ``covid19_view_released`` and read back."""
    schema, lake_root = schema or run_schema("carespark_release"), fresh_dir(spark, "lake")
    ensure_schema(spark, schema, lake_root)
    replace_table(released(covid_view(spark, data_dir)), f"{schema}.covid19_view_released", lake_root)
    return spark.table(f"{schema}.covid19_view_released")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

MATCHED_CONTROLS_SQL = f"""WITH n AS (
  SELECT *, substring(birthDate, 1, 4) AS y,
         row_number() OVER (PARTITION BY gender, substring(birthDate, 1, 4), hasHD, hasCKD, hasBMIOver30, isCovidVaccinated ORDER BY id) AS k
  FROM ({US_RISK_VIEW_SQL}) v WHERE gender IS NOT NULL AND birthDate IS NOT NULL)
SELECT a.id, b.id, a.gender, a.y, a.hasBMIOver30::INT + 3 * a.hasCKD::INT + 2 * a.hasHD::INT
FROM n a JOIN n b USING (gender, y, hasHD, hasCKD, hasBMIOver30, k) WHERE a.isCovidVaccinated AND NOT b.isCovidVaccinated"""

DEIDENTIFIED_RISK_VIEW_SQL = f"""WITH v AS MATERIALIZED (
  SELECT *, substring(birthDate, 1, 4) AS y, substring(postalCode, 1, 3) AS a FROM ({US_RISK_VIEW_SQL}) u),
one AS (SELECT *, count(*) OVER (PARTITION BY gender, y, a) AS n FROM v),
two AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY gender, substring(birthDate, 1, 3), substring(postalCode, 1, 1)) AS n FROM one WHERE n < 11),
three AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY gender, substring(birthDate, 1, 3)) AS n FROM two WHERE n < 11)
SELECT gender, y, a, hasHD, hasCKD, hasBMIOver30, isCovidVaccinated FROM one WHERE n >= 11
UNION ALL SELECT gender, substring(birthDate, 1, 3), substring(postalCode, 1, 1), hasHD, hasCKD, hasBMIOver30, isCovidVaccinated FROM two WHERE n >= 11
UNION ALL SELECT gender, substring(birthDate, 1, 3), NULL, hasHD, hasCKD, hasBMIOver30, isCovidVaccinated FROM three WHERE n >= 11"""
