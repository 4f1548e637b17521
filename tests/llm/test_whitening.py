"""Whitened components against a dense decomposition, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from carespark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "replaced") for k, v in enumerate(vectors)], SCHEMA)


def components(spark, vectors, number=32):
    whole = whitening.whole_vectors(table(spark, vectors))
    return whitening.whitened_components(whole, whitening.Whitening(whole, number)).collect()


@pytest.mark.parametrize(("size", "number"), [(6, 32), (90, 4)])
def test_components_match_a_dense_decomposition(spark, size, number):
    dice = np.random.default_rng(2)
    usable = (dice.normal(size=(300, size)) * np.linspace(1, 4, size)).astype(np.float32)
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] + [1.0] * (size - 1), [-3e38] * size, [1.0]]
    vectors = [*usable.tolist(), usable[0].tolist(), *odd]
    rows = components(spark, vectors, number)
    kept = np.vstack((usable, usable[:1])).astype(np.float64)
    x = np.floor(64 * kept).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    wanted = min(size, number)
    values, directions = values[::-1][:wanted], directions[:, ::-1][:, :wanted]
    want = centred @ directions / np.sqrt(values)
    assert len(rows) == len(x) * wanted
    got, exact = np.zeros_like(want), {}
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        exact[r.vec_id] = r.deviation
        assert r.n == len(x) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / (centred**2).sum() * len(x), rel=1e-9)
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-6)
    sums = [int(s) for s in x.sum(axis=0)]
    assert exact == {k: sum((len(x) * int(c) - s) ** 2 for c, s in zip(row, sums, strict=True)) for k, row in enumerate(x)}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_no_variance_gives_no_components(spark, vectors):
    assert components(spark, vectors) == []


def test_a_dimension_without_variance_is_left_out(spark):
    rows = components(spark, [[float(k), 2.0 * k, 5.0] for k in range(10)])
    assert {r.component for r in rows} == {1} and rows[0].explained == pytest.approx(1)


def test_eigenvectors_that_lie_close_together():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(200, 200)))[0]
    values = np.concatenate(([5.0, 5.0, 5.0 - 1e-9], np.linspace(4, 1, 197)))
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenvectors(lambda c: matrix @ c, 200, 8)
    assert np.allclose(found, values[:8], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
