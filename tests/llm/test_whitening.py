from __future__ import annotations

import numpy as np
import pytest

from strata.llm.integer_vectors import rounded_down
from strata.llm.whitening import whiten


def by_hand(x: np.ndarray):
    """Mean, variances and components of distinct rows, from their covariance matrix."""
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    variance, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    return fit, mean, variance[::-1], axes[:, ::-1]


def check(got, ids, x, components, whole):
    fit, mean, variance, axes = by_hand(whole)
    n, total = len(fit), [int(t) for t in fit.sum(axis=0)]
    found = {}
    for r in got:
        found.setdefault(r.vec_id, {})[r.component] = r
    assert set(found) == set(ids)
    assert len(got) == len(ids) * components
    signs = {}
    for i, row in zip(ids, x):
        for c in range(components):
            r = found[i][c + 1]
            assert r.n == n and r.deviation == sum((n * int(v) - t) ** 2 for v, t in zip(row, total))
            want = (row - mean) @ axes[:, c] / np.sqrt(variance[c])
            if abs(want) > 1e-6:
                assert signs.setdefault(c, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
            assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-7)
            assert r.explained == pytest.approx(variance[c] / variance.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


def frame(spark, ids, x):
    return spark.createDataFrame([(i, v, "a") for i, v in zip(ids, x)], "vec_id long, vector array<long>, whitened string").repartition(5)


def test_equals_covariance_with_copies_and_odd_rows(spark):
    draw = np.random.RandomState(2)
    x = np.floor(draw.randn(150, 9) * np.arange(1, 10) * 20).astype(int) + 1_000_000
    x[100:] = x[3]
    ids = [*range(149), 7]
    rows = [v.tolist() for v in x]
    odd = [(900, None), (901, [1, 2]), (902, [5])]
    got = whiten(frame(spark, [*ids, *(i for i, _ in odd)], [*rows, *(v for _, v in odd)]), components=4).collect()
    assert len(got) == 150 * 4
    check([r for r in got if r.vec_id != 7], [i for i in ids if i != 7], [v for i, v in zip(ids, x) if i != 7], 4, x)


def test_nearly_dependent_and_constant_columns(spark):
    draw = np.random.RandomState(3)
    x = draw.randint(-10**6, 10**6, (200, 4))
    x = np.column_stack([x, x[:, 0] + draw.randint(0, 2, 200), np.full(200, 77), x[:, 1]])
    got = whiten(frame(spark, range(200), x.tolist()), components=7).collect()
    _, _, variance, _ = by_hand(x)
    shares = {r.component: r.explained for r in got}
    assert sorted(shares) == [1, 2, 3, 4, 5]  # one column is constant and one repeats another
    assert all(shares[c] == pytest.approx(variance[c - 1] / variance.sum(), rel=1e-4) for c in shares)
    assert max(r.identity_error for r in got) < 1e-4


def test_deviation_beyond_64_bits(spark):
    got = whiten(frame(spark, [1, 2, 3], [[0, 0], [1 << 30, 5], [-(1 << 31), 1]]), components=1).collect()
    assert {r.vec_id: r.deviation for r in got} == {1: (1 << 30) ** 2 + 36, 2: None, 3: None}


def test_nothing_to_whiten(spark):
    assert whiten(frame(spark, [], [])).collect() == []
    assert whiten(frame(spark, [1, 2], [[4, 5], [4, 5]])).collect() == []
    assert whiten(frame(spark, [1, 2], [None, None])).collect() == []


def test_rounding(spark):
    vectors = [[0.5, -0.51], [float("nan")], [float("inf")], [1.0, None], [], None, [1e30]]
    got = spark.createDataFrame([(v,) for v in vectors], "e array<float>").select(rounded_down("e", 64, 100)).collect()
    assert [r[0] for r in got] == [[132, 67], None, None, None, None, None, None]
