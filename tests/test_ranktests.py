"""Rank tests against a brute-force NumPy computation and the worked
examples."""

from __future__ import annotations

import math

import numpy as np
import pytest

from staykit.operators.ranktests import chi2_sf, exclusive_prefix_sum, kruskal_wallis, mann_whitney


def midranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="mergesort")
    ranks = np.empty(len(values))
    sorted_vals = values[order]
    i = 0
    while i < len(values):
        j = i
        while j + 1 < len(values) and sorted_vals[j + 1] == sorted_vals[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2.0 + 1.0
        i = j + 1
    return ranks


def brute_mw(a, b):
    pooled = np.concatenate([a, b])
    r = midranks(pooled)
    n1, n2 = len(a), len(b)
    u = r[:n1].sum() - n1 * (n1 + 1) / 2
    _, counts = np.unique(pooled, return_counts=True)
    ties = float(((counts.astype(float)) ** 3 - counts).sum())
    n = n1 + n2
    var = n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1)))
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    return u, min(1.0, math.erfc(z / math.sqrt(2))), 2 * u / (n1 * n2) - 1


def side_frame(spark, a, b):
    rows = [(float(x), 1) for x in a] + [(float(x), 2) for x in b]
    return spark.createDataFrame(rows, "v double, s int")


def test_mann_whitney_worked_example(spark):
    res = mann_whitney(side_frame(spark, [1, 2, 2, 5], [2, 3, 5, 6, 7]), "v", "s")
    assert (res.n1, res.n2, res.statistic, res.p_value, res.effect) == (4, 5, 3.5, 0.133277, -0.65)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mann_whitney_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 30, size=200)
    b = rng.integers(5, 40, size=150)
    res = mann_whitney(side_frame(spark, a, b), "v", "s")
    u, p, e = brute_mw(a.astype(float), b.astype(float))
    assert res.statistic == pytest.approx(round(u, 4), abs=1e-4)
    assert res.p_value == pytest.approx(p, abs=2e-6)
    assert res.effect == pytest.approx(e, abs=1e-4)


def test_mann_whitney_skips_small_groups(spark):
    assert mann_whitney(side_frame(spark, [1.0], [2.0, 3.0]), "v", "s") is None


def brute_kw(groups):
    pooled = np.concatenate(groups)
    r = midranks(pooled)
    n = len(pooled)
    total, start = 0.0, 0
    for g in groups:
        total += r[start:start + len(g)].sum() ** 2 / len(g)
        start += len(g)
    _, counts = np.unique(pooled, return_counts=True)
    ties = float(((counts.astype(float)) ** 3 - counts).sum())
    h = (12 / (n * (n + 1)) * total - 3 * (n + 1)) / (1 - ties / (n ** 3 - n))
    k = len(groups)
    return h, chi2_sf(h, k - 1), (h - k + 1) / (n - k)


def test_kruskal_wallis_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    groups = [rng.integers(0, 20, size=n) + shift for n, shift in ((40, 0), (35, 2), (50, 1), (10, 5))]
    rows = [(float(v), f"g{i}") for i, g in enumerate(groups) for v in g]
    df = spark.createDataFrame(rows, "v double, g string")
    res = kruskal_wallis(df, "v", "g", min_size=30)
    h, p, e = brute_kw([g.astype(float) for g in groups[:3]])
    assert (res.n1, res.n2) == (125, 3)
    assert res.statistic == pytest.approx(h, abs=1e-4)
    assert res.p_value == pytest.approx(p, abs=2e-6)
    assert res.effect == pytest.approx(e, abs=1e-4)


def test_kruskal_wallis_needs_two_groups(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b")], "v double, g string")
    assert kruskal_wallis(df, "v", "g", min_size=2) is None


def test_chi2_tail_known_values():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(40.0, 25) == pytest.approx(0.029, abs=5e-4)


def test_prefix_sum_across_buckets(spark):
    rows = [(float(v), 1) for v in range(1000)]
    df = spark.createDataFrame(rows, "v double, w long")
    out = {r["v"]: r["below"] for r in exclusive_prefix_sum(df, "v", "w", "below", buckets=7).collect()}
    assert all(out[float(v)] == v for v in range(1000))
