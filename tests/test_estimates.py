"""Estimators, clipping, least squares and connected components against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from sparkprofile.operators import estimates
from sparkprofile.operators.graph import connected_components, row_star_edges


def _brute_clip(values, k=3.0):
    kept = np.array(values, dtype=float)
    passes = 0
    while True:
        m, s = kept.mean(), kept.std()
        inside = np.abs(kept - m) <= k * s
        if inside.all():
            return passes, len(kept), m, s, m - k * s, m + k * s
        kept = kept[inside]
        passes += 1


def test_sigma_clip_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.gauss(100, 10) for _ in range(2000)] + [1e6, -5e5, 2e4, 900.0] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = estimates.sigma_clip(df)
    passes, n, m, s, low, high = _brute_clip([v for v in values if v is not None])
    assert r["passes"] == passes and r["kept_n"] == n
    assert abs(r["kept_mean"] - m) < 1e-9 * abs(m) and abs(r["kept_std"] - s) < 1e-6 * s
    assert abs(r["low"] - low) < 1e-6 * abs(low) and abs(r["high"] - high) < 1e-6 * abs(high)
    assert r["removed_n"] == 2004 - n


def test_sigma_clip_of_skewed_values_takes_many_passes(spark):
    rng = random.Random(11)
    values = [round(rng.lognormvariate(3, 2), 2) * rng.choice((1, 1, 1, -1)) for _ in range(3000)] + [0.0] * 40
    df = spark.createDataFrame([(v,) for v in values + [float("inf"), float("nan"), None]], "v double")
    r = estimates.sigma_clip(df)
    passes, n, m, s, low, high = _brute_clip(values)
    assert passes > 10 and (r["passes"], r["kept_n"], r["removed_n"]) == (passes, n, len(values) - n)
    assert abs(r["kept_mean"] - m) < 1e-9 * s and abs(r["kept_std"] - s) < 1e-9 * s
    assert abs(r["low"] - low) < 1e-8 * s and abs(r["high"] - high) < 1e-8 * s


def test_sigma_clip_of_no_values(spark):
    r = estimates.sigma_clip(spark.createDataFrame([(None,)], "v double"))
    assert r["kept_n"] == 0 and r["kept_mean"] is None


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x1 = rng.uniform(10, 5000, 500)
    x2 = rng.integers(0, 200, 500).astype(float)
    y = 20 + 0.05 * x1 + 1.5 * x2 + rng.normal(0, 30, 500)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)], "y double, x1 double, x2 double")
    (r,) = estimates.least_squares(df, "y", "x1", "x2").collect()
    design = np.column_stack([np.ones_like(x1), x1, x2])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert np.allclose([r.intercept, r.coef_1, r.coef_2], coef, rtol=1e-7)
    assert abs(r.r2 - r2) < 1e-9 and r.n == 500


def test_least_squares_with_dependent_columns_fits_the_varying_one(spark):
    rows = [(3.0 + 2.0 * x, 0.1 * x, 0.7 * x, 4.0) for x in range(1, 50)]
    df = spark.createDataFrame(rows, "y double, x1 double, x2 double, c double")
    for x1, x2, expected in (("x1", "x2", (3, 20, 0)), ("c", "x1", (3, 0, 20)), ("x1", "c", (3, 20, 0))):
        (r,) = estimates.least_squares(df, "y", x1, x2).collect()
        assert np.allclose([r.intercept, r.coef_1, r.coef_2, r.r2], [*expected, 1])


def test_heavy_hitters_report_exactly_the_frequent_values(spark):
    # One value holds a third of the rows: the skewed case.
    values = [1] * 3400 + [2] * 150 + [3] * 90 + list(range(100, 6460))
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint")
    out = {r.value: r.est_count for r in estimates.heavy_hitters(df, {"t": "v"}).collect()}
    n = len(values)
    assert out == {v: c for v, c in {1: 3400, 2: 150, 3: 90}.items() if c >= 0.01 * n}


def test_approx_quantiles_rank_error(spark):
    values = [float(x) for x in range(1, 10001)] + [1e9] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    out = estimates.approx_quantiles(df, {"v": F.col("v")}, probs).collect()
    arr = np.sort(np.array(values))
    n = len(arr)
    for r in out:
        below = np.searchsorted(arr, r.value, side="left")
        at_or_below = np.searchsorted(arr, r.value, side="right")
        assert r.value in set(values)
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20000).alias("v"))
    (r,) = estimates.approx_distinct(df, {"v": F.col("v")}).collect()
    assert abs(r.approx_distinct - 20000) <= 0.05 * 20000


def test_sampled_histogram_is_seeded(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).cast("string").alias("v"))
    a = sorted(tuple(r) for r in estimates.sampled_histogram(df, F.col("v"), 0.05, 11).collect())
    b = sorted(tuple(r) for r in estimates.sampled_histogram(df, F.col("v"), 0.05, 11).collect())
    assert a == b
    for value, sampled, est in a:
        assert est == round(sampled / 0.05)


def _brute_components(groups):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in groups:
        for n in g:
            parent.setdefault(n, n)
        for n in g[1:]:
            a, b = find(g[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    names = [f"n{i:03d}" for i in range(300)]
    groups = [rng.sample(names, rng.randint(1, 4)) for _ in range(180)]
    groups.append(["zz", "zz", None])
    groups.append(names[:1] * 3)
    df = spark.createDataFrame([(g,) for g in groups], "names array<string>")
    nodes = df.select(F.explode(F.filter("names", lambda n: n.isNotNull())).alias("node"))
    got = {r.node: r.component for r in
           connected_components(nodes, row_star_edges(df, F.col("names"))).collect()}
    want = _brute_components([[n for n in g if n is not None] for g in groups])
    assert got == want
