"""Whitening against a dense eigenvalue decomposition. All vectors are made up for the test."""

import math

import numpy as np
import pytest

from soundstage.llm.whitening import Spectrum, leading_components, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, n string, whitened int"


def turned(values, seed=0):
    """A symmetric matrix with these eigenvalues."""
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    [5.0], [3, 2, 1], [9, 9, 9, 1, 0], [7, 7 - 1e-12, 1e-3, 1e-3, 0, 0], [4, 4 * (1 - 1e-9), 1, 1e-8], [2] * 12,
    [1e9, 1e-3, 1e-3], list(np.linspace(10, 0.1, 40)),
])
def test_leading_components(values):
    matrix = turned(np.array(values, float))
    found, vectors = leading_components(matrix)
    top = max(values)
    expected = [v for v in values if v > 1e-12 * top][:4]
    assert np.allclose(found, expected, rtol=0, atol=1e-12 * top)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * top)


def test_counts_of_eigenvalues():
    values = np.array([5.0, 3, 3, 1, -2, 0])
    spectrum = Spectrum(turned(values))
    assert [spectrum.above(s) for s in (-3, -1, 0.5, 2, 4, 6)] == [int((values > s).sum()) for s in (-3, -1, 0.5, 2, 4, 6)]
    assert len(leading_components(np.zeros((3, 3)))[0]) == 0


def test_whitens_like_a_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 7)) @ rng.standard_normal((7, 7))).astype(np.float32).tolist()
    vectors += vectors[:40] + [vectors[0]] * 500  # one vector makes up most rows
    odd = [None, [], [None] * 7, [math.nan] * 7, [math.inf] + [0.0] * 6, [1.0, 2.0]]
    rows = [(i, v, None, "clash", 0) for i, v in enumerate([*vectors, *odd])] + [(None, vectors[5], 1, None, None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()

    steps = np.floor(256 * np.array(vectors)).astype(int)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (steps - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    assert len(found) == len(vectors) + 1
    for row in found:
        i = 5 if row.vec_id is None else row.vec_id
        assert row.n == n and int(row.deviation) == int(((n * steps[i] - sums) ** 2).sum())
        assert np.allclose(np.abs(row.whitened), np.abs(expected[i]), atol=1e-9)
        assert np.allclose(row.explained, values[:4] / values.sum()) and row.identity_error < 1e-9
    signs = {tuple(np.sign(np.array(r.whitened) * expected[r.vec_id])) for r in found if r.vec_id is not None}
    assert len(signs) == 1


def test_large_entries_stay_exact(spark):
    vectors = [[3e10, 1.0], [-3e10, 2.0], [0.5, 1e30]]
    found = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<double>")).collect()
    x = [[int(c * 256) for c in v] for v in vectors[:2]]
    sums = [a + b for a, b in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in found} == {
        i: sum((2 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)
    }


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(i, [0.5, 1.0], 1, "", 1) for i in range(3)], SCHEMA)).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in same] == [(1, 0, [], [])] * 3
