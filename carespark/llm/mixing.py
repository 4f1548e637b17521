"""Mix the sources of a collection to target weights.

Sizes are summed per source, targets are shared out by weight, and the rate
``target / source size`` says how often a document appears: ``floor(rate)``
times, plus once more with a probability equal to the fraction.  The draw is a
hash of the document and a seed, so a rerun or a retried task repeats it.

In a source with few documents, draws alone can end far from the target.  So the
limit below which a draw gives the extra copy is moved from the fraction to where
the words drawn come nearest to it.  Only a single very long document can then
still keep a small source away from its target.

Only one row per source is ever compared with the others.  Documents meet
their source's row in a broadcast join while there are few sources, else in a
shuffle join.  A null text has size 0, a null source is a source of its own,
and rows that repeat are drawn alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carespark.llm.text import WORD_CLASS
from carespark.operators.joins import small_side
from carespark.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
DRAWS = 1 << 14
"""Different draws that a document can have."""


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD_CLASS}+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Target size per source, from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share
    the total size by them.  No target exceeds ``most_repeats`` times the size
    of its source; what is over goes to the others by weight.  Sorted by how
    soon they reach that limit, the sources up to some point stand at it, and
    the rest share what is left, so one pass over the sources settles all.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1
    soonest = W.orderBy("full_at", "turn")
    return (
        totals.withColumn("turn", turn)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(W.partitionBy()) - F.sum("most").over(soonest) + F.col("most"))
        .withColumn("share", F.col("left") / F.sum("weight").over(soonest.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", F.max(F.when(F.col("full_at") > F.col("share"), F.col("share"))).over(W.partitionBy()))
        .select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))
    )


def draw(key: str = "doc_id", seed: int = 0) -> Column:
    """A number from 0 to ``DRAWS`` that follows from the document and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string"), "source"), F.lit(DRAWS)).cast("int")


def mix_plan(sizes: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """:func:`source_targets` with ``limit``: documents whose draw lies below it get the extra copy.

    The words at each draw are added up per source, at most ``DRAWS`` sums a
    source however large it is.
    """
    targets = cut_lineage(source_targets(sizes))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("rate", rate).withColumn("wanted", (F.col("rate") - F.floor("rate")) * F.col("source_size"))
    at_draw = sizes.groupBy("source", draw(key, seed).alias("draw")).agg(F.sum("size").alias("words")).withColumnRenamed("source", "_source")
    up_to = F.sum("words").over(W.partitionBy("_source").orderBy("draw"))
    drawn = at_draw.withColumn("words", up_to).join(small_side(plan.select("source", "wanted")), F.col("source").eqNullSafe(F.col("_source")))
    miss = F.struct(F.abs(F.col("words") - F.col("wanted")).alias("miss"), (F.col("draw") + 1).alias("limit"), "wanted")
    nearest = drawn.groupBy("_source").agg(F.min(miss).alias("best")).select("_source", F.when(F.col("best.miss") < F.col("best.wanted"), F.col("best.limit")).otherwise(0).alias("limit"))
    return cut_lineage(plan.join(nearest, F.col("source").eqNullSafe(F.col("_source"))).select("source", "source_size", "target", "rate", "limit"))


def with_copies(documents: DataFrame, plan: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have a ``source``."""
    named = plan.withColumnRenamed("source", "_mixed_source")
    return (
        documents.join(small_side(named), F.col("source").eqNullSafe(F.col("_mixed_source")))
        .withColumn("copies", (F.floor("rate") + (draw(key, seed) < F.col("limit")).cast("int")).cast("int"))
        .drop("_mixed_source", "rate", "limit")
    )


def repeated(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Every document as often as the mix takes it, with its number in ``copy``.

    All columns stay as they are; only one named ``copy`` is replaced.
    """
    plan = mix_plan(documents.select("doc_id", "source", word_count("text").alias("size")), seed=seed)
    whole = documents.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "copy"]).alias("row"))
    return with_copies(whole, plan, seed=seed).where("copies > 0").select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


def mixture_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside the target of its source."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = cut_lineage(documents.select("doc_id", "source", word_count("text").alias("size")))
    mixed = with_copies(sizes, mix_plan(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
