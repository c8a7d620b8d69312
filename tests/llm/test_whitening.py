"""Whitened embeddings against numpy, on vectors made up for the test."""

from fractions import Fraction

import numpy as np
import pytest

from tessellate.llm.whitening import fit_whitening, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, v string, x long"


def _rows(seed, count, size):
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) * np.logspace(0, -2, size)
    return [[float(np.float32(c)) for c in row] for row in spread]


def test_whitening_equals_numpy(spark):
    good = _rows(1, 300, 11)
    odd = [None, [], [None] * 11, [float("nan")] * 11, [float("inf")] + [0.0] * 10, [1.0, 2.0], [1e30] * 11]
    df = spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(good + odd)], SCHEMA).repartition(3)
    x = np.floor(np.array(good) * 1024).astype(int) + 100_000
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    got = whiten(df).collect()
    assert len(got) == 8 * n
    table = np.zeros((n, 8))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
    for k in range(8):
        expected = (x - x.mean(axis=0)) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(table[:, k], expected, atol=1e-6) or np.allclose(table[:, k], -expected, atol=1e-6)
    totals = [int(s) for s in x.sum(axis=0)]
    assert {r.vec_id: r.deviation for r in got} == {i: sum((n * int(a) - s) ** 2 for a, s in zip(row, totals)) for i, row in enumerate(x)}


def test_covariance_is_exact_for_huge_offsets(spark):
    rows = [[2.0**35 + i % 3, -(2.0**35) + (i % 2)] for i in range(70)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    model = fit_whitening(whole_vectors(df), 2)
    exact = sum(Fraction(var) for var in (np.var([1024 * (i % 3) for i in range(70)]), np.var([1024 * (i % 2) for i in range(70)])))
    assert model.total_variance == pytest.approx(float(exact), rel=1e-12)


def test_directions_without_variance_have_no_component(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(flat).collect()} == {1}
    assert whiten(flat.where("vec_id = 1")).isEmpty() and whiten(flat.limit(0)).isEmpty()
