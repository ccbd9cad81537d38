"""Plan properties: built-in expressions only, pruned scans, no row-level windows."""

from __future__ import annotations

import pytest

from cellarlake import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["top_countries", "best_wine_per_winery", "priciest_tasters", "exploration_clean", "country_price_box",
     "score_kde", "price_points_band", "staging_file_load", "collation_collisions", "review_upsert_latest"],
)
def test_no_python_in_plan(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_report_reads_only_needed_columns(spark, data_root):
    df = jobs.priciest_tasters(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "description" not in plan and "title" not in plan


def test_best_wine_uses_grouped_maximum_not_window(spark, data_root):
    df = jobs.best_wine_per_winery(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "windowspecdefinition(winery" not in plan and "rank(" not in plan


def test_clean_scan_is_pruned_to_content_columns(spark, data_root):
    df = jobs.imputation_medians(spark, f"{data_root}/sf0.001")
    df.collect()
    schemas = [part.split(">")[0] for part in _plan(df).split("ReadSchema: struct<")[1:]]
    assert schemas and all("received_at" not in s and "file_id" not in s for s in schemas)
