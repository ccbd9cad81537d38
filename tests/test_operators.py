"""Operators against brute-force versions on made-up and given data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlake.operators.bootstrap import bootstrap_trend_band
from cellarlake.operators.graph import propagate_min_labels
from cellarlake.operators.keys import assign_surrogate_keys, number_rows
from cellarlake.operators.sketches import frequent_items, heavy_hitters
from cellarlake.operators.stats import box_stats, histogram, kde_curve, linear_trend, trend_band
from cellarlake.plans.staging_reports import approx_heavy_wineries
from cellarlake.plans.warehouse_reports import approx_median_points_by_variety
from cellarlake.workspace import workspace


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_surrogate_keys_are_dense_and_ordered(spark, parts):
    names = [f"n{random.Random(i).randint(0, 10**6):07d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(parts)
    keyed = assign_surrogate_keys(df, "id", ["name"], num_partitions=parts).collect()
    assert sorted((r.id, r.name) for r in keyed) == list(enumerate(sorted(names), start=1))


def test_number_rows_is_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("v"))
    ids = sorted(r.k for r in number_rows(df, "k").collect())
    assert ids == list(range(1, 1001))


def test_frequent_items_bound(spark):
    # Made up for the test: one value holds a third of the rows, the rest are spread thin.
    rng = random.Random(7)
    values = ["hot"] * 3000 + [f"v{rng.randint(0, 3000)}" for _ in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "w string").repartition(4)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    counters = 50
    est = {r.w: r.estimate for r in frequent_items(df, "w", counters).collect()}
    bound = len(values) / (counters + 1)
    assert exact["hot"] - bound <= est["hot"] <= exact["hot"]
    for v, n in est.items():
        assert exact[v] - bound <= n <= exact[v]
    hh = {r.w: r.line_count for r in heavy_hitters(df, "w", counters).collect()}
    assert "hot" in hh


def test_heavy_wineries_on_given_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    lines = workspace(spark, source).lines
    got = {r.winery: r.line_count for r in approx_heavy_wineries(lines).collect()}
    staged = lines.where(F.col("id").rlike(r"\A[0-9]+\z")).dropDuplicates(["file_id", "line_no"])
    n = staged.count()
    exact = {
        r.k: r.c
        for r in staged.select(F.trim(F.coalesce("winery", F.lit(""))).alias("w")).where(F.col("w") != "")
        .groupBy(F.collate("w", "UNICODE_CI_AI").alias("g")).agg(F.min("w").alias("k"), F.count("*").alias("c")).collect()
    }
    for name, count in exact.items():
        if count >= 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert exact[name] >= 0.009 * n
        assert abs(est - exact[name]) <= 0.001 * n


def test_approx_median_rank_error(spark, data_root):
    wh = workspace(spark, f"{data_root}/sf0.001").warehouse()
    got = {r.variety: (r.n, r.median_points) for r in approx_median_points_by_variety(wh).collect()}
    scored = wh.facts.where(F.col("variety_id").isNotNull() & F.col("points").isNotNull()).join(
        wh.varieties.select("variety_id", F.col("name").alias("variety")), "variety_id"
    )
    groups = {}
    for r in scored.select("variety", "points").collect():
        groups.setdefault(r.variety, []).append(r.points)
    assert set(groups) == set(got)
    for variety, pts in groups.items():
        n, med = got[variety]
        pts.sort()
        assert n == len(pts)
        ranks = [i + 1 for i, p in enumerate(pts) if p == med]
        assert ranks and min(abs(rk - n / 2) for rk in ranks) <= max(1, 0.01 * n) + 1


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        parent[find(a)] = find(b)
    return find


def test_label_propagation_matches_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    labels = spark.createDataFrame([(n, n if int(n[1:]) % 3 else None) for n in nodes], "node string, label string")
    got = {r.node: r.label for r in propagate_min_labels(spark.createDataFrame(edges, "src string, dst string"), labels).collect()}
    find = _components(edges, nodes)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    for group in members.values():
        candidates = [n for n in group if int(n[1:]) % 3]
        want = min(candidates) if candidates else None
        assert all(got[n] == want for n in group)


def test_statistics_on_edge_inputs(spark):
    empty = spark.createDataFrame([], "x double, y double")
    assert histogram(empty, "x").count() == 0
    assert kde_curve(empty, "x").count() == 0
    assert box_stats(empty, "x").count() == 0
    assert trend_band(empty, "x", "y").count() == 0
    constant = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "x double, y double")
    bins = histogram(constant, "x").orderBy("bin").collect()
    assert (bins[0].lo, bins[-1].hi, sum(b.review_count for b in bins)) == (4.5, 5.5, 2)
    assert kde_curve(constant, "x").count() == 0
    fit = linear_trend(constant, "x", "y").first()
    assert (fit.n, fit.slope, fit.intercept, fit.r) == (2, None, None, None)
    assert trend_band(constant, "x", "y").count() == 0


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(11)
    values = np.round(rng.normal(50, 12, 700), 1).tolist() + [20.0, 80.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.review_count for r in histogram(df, "x").orderBy("bin").collect()]
    assert got == np.histogram(values, bins=15)[0].tolist()


def test_bootstrap_band_brackets_the_fit(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(80, 100, 400).astype(float)
    y = 2.0 * x - 150 + rng.normal(0, 5, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    band = bootstrap_trend_band(df, "x", "y", replicates=200).orderBy("position").collect()
    again = bootstrap_trend_band(df, "x", "y", replicates=200).orderBy("position").collect()
    assert len(band) == 100 and band == again
    for row in band:
        assert row.lower <= row.fit <= row.upper and row.replicates == 200
    robust = {r.position: r for r in trend_band(df, "x", "y").collect()}
    mid = band[50]
    width_boot = mid.upper - mid.lower
    width_robust = robust[50].upper - robust[50].lower
    assert 0.6 < width_boot / width_robust < 1.6
