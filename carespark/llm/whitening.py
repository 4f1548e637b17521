"""Whiten embeddings: uncorrelated components of equal variance.

The components are the leading eigenvectors of the vectors' covariance.  They
are found by the Jacobi-Davidson method without ever forming that matrix: tasks
multiply their own centred vectors by some directions and back, and the sums of
their products are all that the driver gets, a few numbers per dimension.  Each
round solves the small problem within the subspace searched so far, locks the
leading components whose residuals have reached double precision, and widens the
subspace by corrections for the others.  An inner MINRES iteration solves the
projected correction equations, for all of them in the same passes over the data.

Vectors are used as whole numbers, ``floor(scale * entry) + offset``, so that sums
and distances are exact.  Rows without a vector, or with entries that are null or
not finite, are dropped, as are vectors with fewer or more dimensions than the
most common number, and empty ones.  Repeated rows count each time.  Components
without any variance are left out; a collection of equal vectors has none, and
neither has an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carespark.llm.tables import VECTOR_SCHEMA, stored, summed, vector_rows

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
SPARE_DIRECTIONS = 4
"""Directions searched beyond the wanted components, which helps where eigenvalues lie close together."""
INNER_STEPS = 3
SUBSPACE_BLOCKS = 4
"""The subspace is narrowed to its best directions when it holds this many times the wanted ones."""
PRECISION = 1e-14
"""Largest residual of a component, as a share of the largest eigenvalue."""
MOST_ROUNDS = 200
LARGEST = 2.0**53
"""Entries that reach this after scaling count as not finite."""
EXACT_UP_TO = 2.0**62
FLAT = 1e-12
"""Share of the largest eigenvalue below which a component has no variance."""

COLUMNS = "component int, n long, deviation long, whitened double, explained double, identity_error double"

Product = Callable[[np.ndarray], np.ndarray]


def whole_vectors(table: DataFrame, vector: str = "embedding", key: str = "vec_id", scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``key`` and ``x``, each usable vector in whole numbers."""

    def whole(entry: Column) -> Column:
        scaled = entry.cast("double") * F.lit(float(scale))
        return F.when(F.abs(scaled) < F.lit(LARGEST), F.floor(scaled) + F.lit(offset))

    found = table.select(key, F.transform(vector, whole).alias("x")).where((F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull()))
    sizes = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.where(F.size("x") == (sizes["size"] if sizes else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


class Moments:
    """Number of vectors, exact sums per dimension and the exact mean in two parts."""

    def __init__(self, vectors: DataFrame) -> None:
        rows = vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("s"), F.count("*").alias("n")).orderBy("at").collect()
        self.count = rows[0]["n"] if rows else 0
        self.sums = [int(r["s"]) for r in rows]
        self.whole = np.array([s // self.count for s in self.sums], np.int64)
        self.rest = np.array([s % self.count / self.count for s in self.sums])

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; the large parts cancel as whole numbers first."""
        return (x - self.whole) - self.rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact squared distance of each vector from the mean, times the squared count; None beyond 64 bits."""
        remainders = np.array([s % self.count for s in self.sums], np.int64)
        rough = self.count**2 * (self.centred(x) ** 2).sum(axis=1)
        steps = np.where((rough < EXACT_UP_TO)[:, None], (x - self.whole) * self.count - remainders, 0)
        return [int(d) if r < EXACT_UP_TO else None for d, r in zip((steps * steps).sum(axis=1), rough, strict=True)]


def covariance_product(vectors: DataFrame, moments: Moments) -> Product:
    """A function that multiplies the covariance by some columns in one pass over the vectors."""
    context = vectors.sparkSession.sparkContext

    def multiply(columns: np.ndarray) -> np.ndarray:
        shared = context.broadcast((moments, columns))

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            moments, columns = shared.value
            total = np.zeros(columns.shape)
            for batch in batches:
                centred = moments.centred(_matrix(batch))
                total += centred.T @ (centred @ columns)
            yield vector_rows(total.ravel())

        sums = summed(vectors.select("x").mapInArrow(partial, VECTOR_SCHEMA), columns.size)
        return sums.reshape(columns.shape) / moments.count

    return multiply


def minres(multiply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, after some steps of least residuals."""

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).sum(axis=0)

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > np.finfo(float).tiny)

    solution, left = np.zeros_like(right), right.copy()
    trail = [(right, multiply(right))]
    for step in range(steps):
        direction, image = trail[-1]
        share = ratio(dot(left, image), dot(image, image))
        solution += share * direction
        left -= share * image
        if step + 1 < steps:
            new, new_image = image, multiply(image)
            for past, past_image in trail[::-1]:
                part = ratio(dot(new_image, past_image), dot(past_image, past_image))
                new, new_image = new - part * past, new_image - part * past_image
            trail = [trail[-1], (new, new_image)]
    return solution


def added_directions(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Orthonormal directions that the new columns add to an orthonormal basis."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, sizes > 1e-10]
    left -= basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def leading_eigenvectors(multiply: Product, size: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix of ``size`` rows, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, size)
    block = min(size, wanted + SPARE_DIRECTIONS)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, block)))[0]
    images = multiply(basis)
    locked = 0
    for _ in range(MOST_ROUNDS):
        # Rayleigh-Ritz: the best eigenvectors within the subspace.
        inner = basis.T @ images
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors, products = basis @ turns, images @ turns
        residuals = products[:, :block] - vectors[:, :block] * values[:block]
        sizes = np.linalg.norm(residuals, axis=0)
        good = sizes <= PRECISION * max(values[0], np.finfo(float).tiny)
        locked = int(np.argmin(np.append(good[:wanted], False)))
        if locked == wanted or basis.shape[1] == size:
            return values[:wanted], vectors[:, :wanted]
        if basis.shape[1] + block > SUBSPACE_BLOCKS * block:
            kept = min(2 * block, basis.shape[1])
            vectors, products = vectors[:, :kept], products[:, :kept]
        open_ones = np.arange(locked, block)[~good[locked:]]
        own, shifts, settled = vectors[:, open_ones], values[open_ones], vectors[:, :locked]

        def projected(x: np.ndarray, own: np.ndarray = own, settled: np.ndarray = settled) -> np.ndarray:
            x = x - settled @ (settled.T @ x)
            return x - own * (own * x).sum(axis=0)

        def correction(x: np.ndarray, shifts: np.ndarray = shifts, projected: Product = projected) -> np.ndarray:
            x = projected(x)
            return projected(multiply(x) - x * shifts)

        corrections = projected(minres(correction, -projected(residuals[:, open_ones]), INNER_STEPS))
        new = added_directions(vectors, corrections)
        if not new.shape[1]:
            new = added_directions(vectors, np.random.default_rng(seed + basis.shape[1]).normal(size=(size, 1)))
        basis, images = np.hstack((vectors, new)), np.hstack((products, multiply(new)))
    raise ArithmeticError(f"{wanted - locked} of {wanted} eigenvectors have not reached double precision")


class Whitening:
    """Components fitted to a collection of whole vectors."""

    def __init__(self, vectors: DataFrame, components: int = COMPONENTS) -> None:
        self.moments = Moments(vectors)
        size = len(self.moments.sums)
        self.values, self.vectors, self.trace = np.zeros(0), np.zeros((size, 0)), 0.0
        if size:
            squares = self._summed(vectors, lambda x: (self.moments.centred(x) ** 2).sum(axis=0), size)
            self.trace = squares.sum() / self.moments.count
        if self.trace:
            values, found = leading_eigenvectors(covariance_product(vectors, self.moments), size, components)
            some = values > FLAT * values[0]
            self.values, self.vectors = values[some], found[:, some]
        width = len(self.values)
        self.identity_error = 0.0
        if width:
            spread = self._summed(vectors, lambda x: (lambda w: w.T @ w)(self.whitened(x)), width * width)
            self.identity_error = float(np.abs(spread.reshape(width, width) / self.moments.count - np.eye(width)).max())

    @staticmethod
    def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """The sum of what a function gives for the vectors of each batch."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += of(_matrix(batch)).ravel()
            yield vector_rows(total)

        return summed(vectors.select("x").mapInArrow(partial, VECTOR_SCHEMA), size)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.moments.centred(x) @ self.vectors / np.sqrt(self.values)


def whitened_components(vectors: DataFrame, fit: Whitening, key: str = "vec_id") -> DataFrame:
    """A row for each vector and component, with the whitened coordinate and how good the fit is.

    ``deviation`` is the squared distance from the mean times the squared
    number of vectors, null where it exceeds 64 bits.  ``explained`` is the
    component's share of all variance, ``identity_error`` the largest entry by
    which the whitened covariance differs from the identity.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fit)
    schema = StructType(vectors.select(key).schema.fields + StructType.fromDDL(COLUMNS).fields)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        width = len(fit.values)
        for batch in batches if width else ():
            x, rows = _matrix(batch), len(batch)
            row = pa.array(np.repeat(np.arange(rows), width))
            columns = [
                batch.column(key).take(row),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * width, fit.moments.count)),
                pa.array(fit.moments.deviations(x), pa.int64()).take(row),
                pa.array(fit.whitened(x).ravel()),
                pa.array(np.tile(fit.values / fit.trace, rows)),
                pa.array(np.full(rows * width, fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.select(key, "x").mapInArrow(project, schema)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in up to 32 whitened components."""
    vectors = stored(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "vectors")
    return whitened_components(vectors, Whitening(vectors))
