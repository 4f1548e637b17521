"""Terminology predicates as Column expressions and SQL functions.

A coding is matched by its ``system|code`` token (the FHIR token spelling;
system URIs do not contain ``|``).  The Column and SQL forms test the codings
of one row against an expanded code set inlined as a hash-set literal, so
they run inside the row with no join.  For very large code sets the join form
in ``operators.terminology.matching_codings`` is faster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.schemas import CODING
from carespark.operators.terminology import Concept, at_or_above, at_or_below, value_set

CODING_ARRAY_SQL_TYPE = f"ARRAY<{CODING}>"


# An expression or SQL function holds its whole code set, so the set must be small.
MOST_CODES = 100_000


def _tokens(codes: DataFrame) -> list[str]:
    rows = codes.select("system", "code").where("system is not null and code is not null").distinct().limit(MOST_CODES + 1).collect()
    if len(rows) > MOST_CODES:
        raise ValueError(f"more than {MOST_CODES} codes: join with operators.terminology.matching_codings instead")
    return sorted(f"{r.system}|{r.code}" for r in rows)


def codings_in(codings: Column, tokens: list[str]) -> Column:
    """True when some coding's ``system|code`` is one of ``tokens``; never NULL."""
    return F.coalesce(
        F.exists(codings, lambda c: F.concat(c.system, F.lit("|"), c.code).isin(tokens)), F.lit(False)
    )


def subsumed_by(codings: Column, edges: DataFrame, concept: Concept) -> Column:
    """Some coding is at or below ``concept`` (a concept subsumes itself)."""
    codes, _ = at_or_below(edges, [concept])
    return codings_in(codings, _tokens(codes))


def subsumes(codings: Column, edges: DataFrame, concept: Concept) -> Column:
    """Some coding is at or above ``concept``."""
    codes, _ = at_or_above(edges, [concept])
    return codings_in(codings, _tokens(codes))


def member_of(codings: Column, members: DataFrame, url: str) -> Column:
    """Some coding belongs to the value set ``url``; false for a value set without members."""
    return codings_in(codings, _tokens(value_set(members, url)))


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


# Coding arrays read with only their keys (see schemas.CODING_KEYS).
CODING_KEYS_ARRAY_SQL_TYPE = "ARRAY<STRUCT<system:STRING,code:STRING>>"


def register_code_set_function(
    spark: SparkSession, name: str, tokens: list[str], coding_type: str = CODING_ARRAY_SQL_TYPE
) -> None:
    """Create SQL function ``name(codings) -> BOOLEAN`` testing a code set.

    ``coding_type`` is the SQL type of the argument: full Codings by default,
    or ``CODING_KEYS_ARRAY_SQL_TYPE`` for codings read with keys only.
    """
    values = ", ".join(_sql_literal(t) for t in tokens) or "NULL"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(codings {coding_type}) RETURNS BOOLEAN "
        f"RETURN coalesce(exists(codings, c -> concat(c.system, '|', c.code) IN ({values})), false)"
    )


def register_subsumed_by(
    spark: SparkSession, name: str, edges: DataFrame, concept: Concept, coding_type: str = CODING_ARRAY_SQL_TYPE
) -> None:
    """SQL function: some coding is at or below ``concept``."""
    codes, _ = at_or_below(edges, [concept])
    register_code_set_function(spark, name, _tokens(codes), coding_type)


def register_subsumes(
    spark: SparkSession, name: str, edges: DataFrame, concept: Concept, coding_type: str = CODING_ARRAY_SQL_TYPE
) -> None:
    """SQL function: some coding is at or above ``concept``."""
    codes, _ = at_or_above(edges, [concept])
    register_code_set_function(spark, name, _tokens(codes), coding_type)


def register_member_of(
    spark: SparkSession, name: str, members: DataFrame, url: str, coding_type: str = CODING_ARRAY_SQL_TYPE
) -> None:
    """SQL function: some coding belongs to value set ``url``."""
    register_code_set_function(spark, name, _tokens(value_set(members, url)), coding_type)
