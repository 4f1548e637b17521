"""Keep documents in proportion to how much they resemble good ones.

Two generative models give the odds of hashed token unigrams and bigrams: one
of good texts, known from labels, and one of all texts.  The ratio of the two is a document's
importance weight.  Adding Gumbel noise to the logarithms of the weights and
taking the k largest draws k documents without replacement in proportion to
the weights.  ``k`` is the number of documents that the weights, each counted
as one at most, add up to, so it follows the share of good texts.

The noise is a hash of the document's id, so reruns agree.  Null and empty
texts weigh 1.  Documents tied with the last one taken stay as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.tables import VECTOR_SCHEMA, stored, summed, vector_rows
from carespark.llm.text import Words, free_name, gram_hashes, slices, with_text_columns

FEATURES = 10_000
LABELLED_ROWS = 20_000
"""At most so many labelled rows, chosen by a hash of their id, describe good texts."""
PSEUDO_COUNTS = 5
"""A feature counts as seen so often at the usual share of good texts before any label is read."""

# Letters, digits and bytes beyond ASCII make one kind of token, other signs another.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and where those of each text begin."""
    tokens = Words(texts, lower=False, kinds=_KINDS)
    hashes, rows = tokens.hashes(), tokens.rows
    pairs = gram_hashes(hashes, 2)[rows[1:] == rows[:-1]] if len(rows) > 1 else hashes[:0]
    pair_rows = rows[1:][rows[1:] == rows[:-1]]
    both = np.concatenate((hashes, pairs)) % np.uint64(FEATURES)
    order = np.argsort(np.concatenate((rows, pair_rows)), kind="stable")
    return both[order].astype(np.int64), np.concatenate(([0], np.cumsum(np.bincount(np.concatenate((rows, pair_rows)), minlength=len(texts)))))


def log_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Logarithm of each feature's odds in good texts over those in all texts.

    The odds in all texts come from every document.  Those in good texts are
    the same, each times the share of the feature's labelled occurrences that
    lie in good texts; few labels then shift few features.  ``labels`` has
    ``doc_id`` and ``quality``, 1 for good texts.
    """
    sample = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    marked = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", F.coalesce(F.col("good").cast("int") + 1, F.lit(0)).alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 * FEATURES, np.int64)
        for batch in batches:
            for part in slices(batch):
                features, begins = _features(part.column("text"))
                label = np.repeat(part.column("label").to_numpy(), np.diff(begins))
                total += np.bincount(features + FEATURES * label, minlength=3 * FEATURES)
        yield vector_rows(total)

    unlabelled, bad, good = summed(marked.mapInArrow(count, VECTOR_SCHEMA), 3 * FEATURES).reshape(3, FEATURES)
    raw = unlabelled + bad + good + 1
    usual = (good.sum() + 1) / (good.sum() + bad.sum() + 1)
    share = (good + PSEUDO_COUNTS * usual) / (good + bad + PSEUDO_COUNTS)
    return np.log(share) - np.log((raw * share).sum() / raw.sum())


def with_log_weights(documents: DataFrame, ratios: np.ndarray, keep: list[str] | None = None, name: str = "log_weight") -> DataFrame:
    """Add the column ``name``, the logarithm of each document's importance weight; equal texts weigh the same."""
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def weigh(texts: pa.Array) -> list[pa.Array]:
        features, begins = _features(texts)
        # Each text is summed by itself, so that no rounding carries over from others.
        totals = np.add.reduceat(np.append(shared.value[features], 0.0), begins[:-1]) if len(texts) else np.zeros(0)
        return [pa.array(np.where(np.diff(begins) > 0, totals, 0.0))]

    return with_text_columns(documents, f"{name} double", lambda: weigh, keep=keep)


def gumbel_key(log_weight: str = "log_weight", key: str = "doc_id", seed: int = 0) -> Column:
    """Log weight plus Gumbel noise that follows from the id and the seed."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(1 << 48)) + 0.5) / float(1 << 48)
    return F.col(log_weight) - F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a column, by counting rows in ever narrower ranges."""
    if k <= 0:
        return float("inf")
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        inside = rows.where(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.col(column)
        counted = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("rows"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for part in sorted(counted, key=lambda r: -r.low):
            if k <= part.rows:
                low, high = part.low, part.high
                break
            k -= part.rows
        else:
            return low
    return low


def _threshold(weights: DataFrame) -> float:
    expected = weights.agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0]
    return kth_largest(weights, "sort_key", round(expected or 0))


def resampled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the sample takes, as they were."""
    ratios = log_ratios(documents, labels)
    weights = stored(with_log_weights(documents, ratios, keep=["doc_id"]).withColumn("sort_key", gumbel_key()), "weights")
    name = free_name(documents, "_log_weight")
    return with_log_weights(documents, ratios, name=name).where(gumbel_key(name) >= _threshold(weights)).drop(name)


def document_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log weight of every document, its key with noise, and whether the sample takes it."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    weights = stored(with_log_weights(documents, log_ratios(documents, labels), keep=["doc_id"]).withColumn("sort_key", gumbel_key()), "weights")
    return weights.withColumn("kept", F.col("sort_key") >= _threshold(weights))
