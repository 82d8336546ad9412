"""Whitening against exact covariances, with weak, constant and dependent dimensions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from pulsekit.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n string, whitened int"


def _rows(spark, x, extra=()):
    rows = [(i, [int(v) for v in r], "n", 1) for i, r in enumerate(x)]
    return spark.createDataFrame([*rows, *extra], SCHEMA).repartition(5)


def _covariance(x) -> np.ndarray:
    n, s = len(x), [sum(map(int, c)) for c in np.array(x).T]
    scaled = [[n * int(v) - t for v, t in zip(r, s)] for r in x]
    return np.array([[float(Fraction(sum(r[i] * r[j] for r in scaled), n**3)) for j in range(len(s))] for i in range(len(s))])


def test_whitening_equals_exact_covariance(spark):
    draw = np.random.default_rng(2)
    x = np.floor(draw.normal(size=(300, 6)) * [1e6, 3e4, 900, 40, 8, 2]).astype(int) + 10**9
    x[:, 5] += x[:, 0]  # a weak direction beside a strong one
    rows = whitening.whitened_components(_rows(spark, x), 5).collect()
    values, vectors = np.linalg.eigh(_covariance(x))
    assert len(rows) == 300 * 5 and {r.n for r in rows} == {300}
    got = {(r.vec_id, r.component): r for r in rows}
    assert np.allclose([got[0, k].explained for k in range(1, 6)], values[::-1][:5] / values.sum(), rtol=1e-4, atol=0)
    assert rows[0].identity_error < 1e-4
    w = np.array([[got[i, k].whitened for k in range(1, 6)] for i in range(300)])
    assert np.abs(w.T @ w / 300 - np.eye(5)).max() < 1e-4
    first = (x - x.mean(axis=0)) @ vectors[:, -1] / np.sqrt(values[-1])
    assert np.allclose(np.abs(w[:, 0]), np.abs(first), atol=1e-6)
    s = [sum(map(int, c)) for c in x.T]
    assert all(got[i, 1].deviation in (None, sum((300 * int(v) - t)**2 for v, t in zip(x[i], s))) for i in range(300))


def test_dependent_dimensions_have_no_component(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(-50, 50, (200, 3))
    x = np.c_[x, x[:, 0], np.full(200, 7), x[:, 1] + x[:, 2]] + 1_000_000
    rows = whitening.whitened_components(_rows(spark, x)).collect()
    assert {r.component for r in rows} == {1, 2, 3}
    assert rows[0].identity_error < 1e-8 and abs(sum({r.component: r.explained for r in rows}.values()) - 1) < 1e-9
    s = x.sum(axis=0)
    assert all(r.deviation == ((200 * x[r.vec_id] - s)**2).sum() for r in rows)


def test_odd_vectors_are_left_out(spark):
    x = np.array([[1, 2], [3, 5], [1, 2], [4, 4]])
    odd = [(10, None, None, None), (11, [1, None], "n", 1), (12, [], "n", 1), (13, [1, 2, 3], "n", 1), (None, [1, 2], "n", 1)]
    rows = whitening.whitened_components(_rows(spark, x, odd)).collect()
    assert {r.n for r in rows} == {5} and {r.vec_id for r in rows} == {0, 1, 2, 3, None} and len(rows) == 10


@pytest.mark.parametrize("x", [[], [[5, 6]], [[5, 6]] * 9])
def test_nothing_varies(spark, x):
    assert whitening.whitened_components(_rows(spark, x)).collect() == []


def test_products_beyond_64_bits(spark):
    x = [[2**61, 0], [-2**61, 4], [0, 1]]
    rows, w, _ = whitening.whitened(_rows(spark, x))
    s = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in rows.collect()} == {
        i: sum((3 * v - t)**2 for v, t in zip(r, s)) for i, r in enumerate(x)}
