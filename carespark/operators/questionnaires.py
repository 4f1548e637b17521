"""Recursive questionnaire items: unnesting, outlines and answer lookups.

Items nest recursively (``item.item...``).  Level 0 is a resource's item list
and level k+1 the item lists of level-k items.  Outlines unnest level by level
with ``explode_outer`` so childless items and empty questionnaires keep a row;
answer lookups stay inside the row with higher-order functions, so they need
no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from carespark.functions.collections import first_present


def item_levels(df: DataFrame, column: str = "item") -> int:
    """Number of item levels the schema of ``df`` carries."""
    dtype = df.schema[column].dataType
    levels = 0
    while isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        levels += 1
        fields = {f.name: f.dataType for f in dtype.elementType.fields}
        dtype = fields.get("item")
    return levels


def unnest_levels(df: DataFrame, max_level: int, prefix: str = "item", column: str = "item") -> DataFrame:
    """Add ``<prefix>0 .. <prefix>{max_level}``, one exploded item per level.

    Parents without children keep a row with NULLs below them; items below
    ``max_level`` are not unnested.
    """
    out = df.withColumn(f"{prefix}0", F.explode_outer(column))
    for level in range(1, max_level + 1):
        out = out.withColumn(f"{prefix}{level}", F.explode_outer(F.col(f"{prefix}{level - 1}.item")))
    return out


def _level_fields(df: DataFrame, column: str) -> list[set[str]]:
    """Field names of the item struct at each level of ``df[column]``."""
    out = []
    dtype = df.schema[column].dataType
    while isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        fields = {f.name: f.dataType for f in dtype.elementType.fields}
        out.append(set(fields))
        dtype = fields.get("item")
    return out


def _project(fields: list[str], present: set[str], level: int):
    def value(x: Column, f: str) -> Column:
        if f == "child_count":
            return F.coalesce(F.size(x.getField("item")), F.lit(0)) if "item" in present else F.lit(0)
        return x.getField(f) if f in present else F.lit(None)

    def build(x: Column) -> Column:
        cols = [value(x, f).alias(f) for f in fields]
        return F.struct(*cols, F.lit(level).alias("level"))

    return build


def all_items(df: DataFrame, levels: int, fields: list[str], column: str = "item") -> Column:
    """Every item of every level, projected to ``fields`` plus ``level``, as one array.

    Levels come in order (all level-0 items, then level 1, ...).  A field
    missing at a level reads as NULL; the pseudo-field ``child_count`` gives
    the number of child items (0 at the deepest level, which has none).
    """
    present = _level_fields(df, column)[:levels]
    per_level = []
    current = F.col(column)
    for level, names in enumerate(present):
        per_level.append(F.transform(F.coalesce(current, F.array()), _project(fields, names, level)))
        if level + 1 < len(present):
            current = F.flatten(F.array_compact(current.getField("item")))
    if len(per_level) == 1:
        return per_level[0]
    return F.concat(*per_level)


def answer_at(level1_items: Column, link_id: str) -> Column:
    """First non-null answer ``valueString`` of the items with ``link_id``."""
    matching = F.filter(level1_items, lambda x: x.linkId == F.lit(link_id))
    answers = F.flatten(F.array_compact(matching.getField("answer")))
    return first_present(answers.getField("valueString"))


def level1_items(items: Column) -> Column:
    """Items of top-level items, in order (``item.item``)."""
    return F.flatten(F.array_compact(items.getField("item")))


def pivot_first_answers(responses: DataFrame, questions: dict[str, str]) -> DataFrame:
    """First answers of level-1 questions as columns, through a pivot.

    The shuffle-based alternative to in-row lookups: level-1 items are
    exploded with their positions, and a pivot over the listed linkIds (given
    values, so no discovery pass) keeps per response the first non-null
    ``valueString`` in document order.  ``questions`` maps output column to
    linkId.  Every response yields a row.
    """
    top = responses.select("id", F.col("subject.reference").alias("subject"), F.posexplode_outer("item").alias("p0", "i0"))
    rows = top.select("id", "subject", "p0", F.posexplode_outer("i0.item").alias("p1", "i1")).select(
        "id", "subject",
        F.col("i1.linkId").alias("linkId"),
        first_present(F.col("i1.answer.valueString")).alias("value"),
        F.struct("p0", "p1").alias("position"),
    )
    ordered = rows.withColumn("position", F.when(F.col("value").isNotNull(), F.col("position")))
    links = list(questions.values())
    pivoted = ordered.groupBy("id", "subject").pivot("linkId", links).agg(F.min_by("value", "position"))
    return pivoted.select("id", "subject", *[F.col(f"`{link}`").alias(name) for name, link in questions.items()])
