"""Exact quantiles against NumPy, and known reviews over several loads."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cellarlake.operators import selection
from cellarlake.operators.selection import exact_quantiles, spread_box_stats
from cellarlake.operators.stats import box_stats
from cellarlake.plans.known_reviews import account_for_reviews
from cellarlake.workspace import workspace


def test_quantiles_of_many_values(spark, monkeypatch):
    monkeypatch.setattr(selection, "BUCKETS", 7)
    random = np.random.default_rng(8)
    groups = {"a": random.normal(size=700), "b": np.exp(random.normal(size=301) * 20), None: np.repeat([3.0, 4.0], 5), "one": np.array([-2.5])}
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("a", None), ("empty", None)]
    frame = spark.createDataFrame(rows, "name string, value double")
    shares = (0.0, 0.25, 0.5, 0.999, 1.0)
    found = {r["name"]: (r.n, r.quantiles) for r in exact_quantiles(frame, "value", shares, ["name"]).collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        assert found[name][0] == len(values) and np.allclose(found[name][1], np.quantile(values, shares), rtol=1e-12)
    assert exact_quantiles(frame.limit(0), "value", shares).count() == 0
    plain = {r["name"]: r for r in box_stats(frame, "value", by=["name"]).collect()}
    for r in spread_box_stats(frame, "value", by=["name"]).collect():
        assert all(np.isclose(r[c], plain[r["name"]][c]) for c in ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"))


def test_known_reviews_do_not_depend_on_the_loads(spark, data_root):
    lines = workspace(spark, f"{data_root}/odd").lines
    once = sorted(map(tuple, account_for_reviews(spark, lines, "test_known_once").collect()))
    arrived = lines.groupBy("file_id").agg(F.min("received_at").alias("t")).orderBy("t", "file_id").collect()
    first = [r.file_id for r in arrived[: len(arrived) // 2]]
    account_for_reviews(spark, lines.where(F.col("file_id").isin(first)), "test_known_parts")
    for _ in range(2):
        assert sorted(map(tuple, account_for_reviews(spark, lines, "test_known_parts").collect())) == once
