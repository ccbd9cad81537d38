"""The reports of every month against a warehouse built anew from the files up to then."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellarlake import jobs
from cellarlake.plans import warehouse_reports as wr
from cellarlake.plans.warehouse import build_warehouse
from cellarlake.workspace import workspace

REPORTS = ("top_countries", "top_varieties_in_region", "avg_price_by_points", "priciest_tasters", "top_varieties_in_country",
           "wineries_by_variety_range", "best_wine_per_winery")


def _rows(frame):
    """Rows as sets of filled fields, with how often each occurs."""
    return Counter(frozenset((k, v) for k, v in r.asDict().items() if v is not None) for r in frame.collect())


def _full_load(lines):
    warehouse = build_warehouse(lines)
    return sum((_rows(getattr(wr, name)(warehouse).withColumn("report", F.lit(name))) for name in REPORTS), Counter())


def _month(frame, month):
    return _rows(frame.where(F.col("load_month") == F.lit(month)).drop("load_month"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_months_equal_full_loads(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    lines = workspace(spark, source).lines
    reports = jobs.warehouse_reports_by_month(spark, source)
    arrived = {r.file_id: r.month for r in lines.groupBy("file_id").agg(F.trunc(F.min("received_at"), "month").alias("month")).collect()}
    months = sorted(set(arrived.values()))
    for month in {months[0], months[len(months) // 2], months[-1]}:
        files = [f for f, m in arrived.items() if m <= month]
        assert _month(reports, month) == _full_load(lines.where(F.col("file_id").isin(files)))
    before = _rows(reports)
    assert _rows(jobs.warehouse_reports_by_month(spark, source)) == before
