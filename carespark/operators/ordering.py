"""Numbering and as-of look-ups within groups of any size.

A plain window gathers each group in one task.  Here rows are dealt to
partitions by their place in the overall order, so that a very large group
spans several.  Each partition works on its own share; only groups that
continue from an earlier partition, at most one a partition, need a value
carried over from there.

Group columns must not be NULL.  Rows that tie in the whole order keep any
order among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.operators.joins import small_side
from carespark.session import staged


def _dealt(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    return staged(rows.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "ordered")


def _earlier_parts(by: list[str]):
    return Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def numbered_within(rows: DataFrame, by: list[str], order: list[str], name: str = "number") -> DataFrame:
    """Add each row's number, from 1, within its group."""
    dealt = _dealt(rows, by, order)
    shares = dealt.groupBy(*by, "_part").agg(F.count("*").alias("_n"))
    carried = shares.select(*by, "_part", F.sum("_n").over(_earlier_parts(by)).alias("_before")).where("_before > 0")
    place = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order))
    placed = dealt.withColumn(name, place).join(small_side(carried), [*by, "_part"], "left")
    return placed.withColumn(name, (F.col(name) + F.coalesce("_before", F.lit(0))).cast("long")).drop("_part", "_before")


def with_latest(rows: DataFrame, by: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the latest non-null ``value`` of the group at or before each row."""
    dealt = _dealt(rows, by, order)
    last = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value"))))
    shares = dealt.groupBy(*by, "_part").agg(last.alias("_last"))
    carried = shares.select(*by, "_part", F.last("_last", ignorenulls=True).over(_earlier_parts(by)).alias("_last")).where("_last is not null")
    own = F.last(value, ignorenulls=True).over(Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = dealt.withColumn(name, own).join(small_side(carried), [*by, "_part"], "left")
    return found.withColumn(name, F.coalesce(name, "_last._value")).drop("_part", "_last")
