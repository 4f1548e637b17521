"""Intermediate tables, sums of fixed-size vectors, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet below the shared scratch folder and read it back.

    Later steps then start from the written rows, also after losing executors.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(side: DataFrame) -> DataFrame:
    """Keep a side of a join that grows with the collection out of the driver's memory.

    Spark would broadcast it while it is below a limit, and many such joins
    run at the same time.
    """
    return side.hint("shuffle_merge")


VECTOR_CHUNK = 1 << 12
VECTOR_SCHEMA = "chunk int, amounts array<double>"


def vector_rows(vector: np.ndarray) -> pa.RecordBatch:
    """A vector as rows of fixed-size chunks, without those that are all zero."""
    padded = np.zeros(-(-len(vector) // VECTOR_CHUNK) * VECTOR_CHUNK)
    padded[: len(vector)] = vector
    chunks = padded.reshape(-1, VECTOR_CHUNK)
    some = np.flatnonzero(chunks.any(axis=1)).astype(np.int32)
    amounts = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * VECTOR_CHUNK, chunks[some].ravel())
    return pa.RecordBatch.from_arrays([pa.array(some), amounts], ["chunk", "amounts"])


def summed(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of vectors that tasks gave as :func:`vector_rows`.

    Each task adds up some chunks as they stream in; the driver gets the one
    vector of ``size`` numbers, whatever the number of tasks.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            amounts = batch.column("amounts").flatten().to_numpy().reshape(-1, VECTOR_CHUNK)
            for chunk, row in zip(batch.column("chunk").to_pylist(), amounts, strict=True):
                total[chunk] = total[chunk] + row if chunk in total else row.copy()
        for chunk, row in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([row], pa.list_(pa.float64()))], ["chunk", "amounts"])

    out = np.zeros(-(-size // VECTOR_CHUNK) * VECTOR_CHUNK)
    for part in vectors.repartition("chunk").mapInArrow(add, VECTOR_SCHEMA).toArrow().to_batches():
        rows = part.column("amounts").flatten().to_numpy().reshape(-1, VECTOR_CHUNK)
        out.reshape(-1, VECTOR_CHUNK)[part.column("chunk").to_numpy()] = rows
    return out[:size]


def _lowest(edges: DataFrame) -> DataFrame:
    """Each ``a`` with its smallest ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _larger_to_lowest(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest one around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(shuffled(_lowest(both)), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _smaller_to_lowest(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest one."""
    low = _lowest(edges)
    others = edges.join(shuffled(low), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(low.withColumnRenamed("low", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, from edges ``a``, ``b``.

    Roots themselves have no row.  Two alternating steps pull every node to the
    smallest one near it, until each component is a star; the number of rounds
    grows with the logarithm of its diameter.  Only minima are formed per node,
    so that a node with very many neighbours is no burden to one task.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        edges = stored(_smaller_to_lowest(_larger_to_lowest(edges)), "components")
