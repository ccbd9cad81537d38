"""Taster effects and expected prices against brute force, and the accounts of delivered files."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cellarlake import jobs
from cellarlake.plans.delivered import explore_delivered_files, load_delivered_files
from cellarlake.plans.tasting_insights import taster_effects

from .fixtures import write_delivered_files


def test_taster_effects_match_least_squares():
    random = np.random.default_rng(5)
    cells = pd.DataFrame([(t, v, int(random.integers(1, 30))) for t in "abcdef" for v in "uvwxyz" if random.random() < 0.6 or v == "u"],
                         columns=["taster", "variety", "n"])
    cells["total"] = cells["n"] * random.normal(88, 3, len(cells))
    design = pd.get_dummies(cells[["taster", "variety"]]).to_numpy(float)
    root = np.sqrt(cells["n"].to_numpy(float))
    solved = np.linalg.lstsq(design * root[:, None], (cells["total"] / cells["n"]).to_numpy() * root, rcond=None)[0][:6]
    weights = cells.groupby("taster")["n"].sum().to_numpy()
    expected = solved - solved @ weights / weights.sum() + cells["total"].sum() / cells["n"].sum()
    got = taster_effects(cells).sort_values("taster")
    assert np.allclose(got["adjusted_points"], expected, atol=1e-8)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjusted_scores_cover_all_tasters(spark, data_root, folder):
    rows = jobs.taster_adjusted_scores(spark, f"{data_root}/{folder}").collect()
    clean = jobs._clean(spark, f"{data_root}/{folder}")
    known = clean.where("taster_name != 'N/A - Desconocido' AND variety != 'N/A - Desconocido'")
    assert sum(r.review_count for r in rows) == known.count()
    assert len(rows) == known.select("taster_name").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_prices_beat_the_score_line(spark, data_root, folder):
    rows = jobs.expected_price(spark, f"{data_root}/{folder}").collect()
    assert all(math.isfinite(r.expected_price) and r.expected_price > 0 for r in rows)
    x, y = np.array([r.points for r in rows]), np.log([r.price for r in rows])
    line = np.polyval(np.polyfit(x, y, 1), x)
    error = np.sqrt(np.mean((np.log([r.expected_price for r in rows]) - y) ** 2))
    assert len(rows) < 100 or error <= 0.01 + 1.02 * np.sqrt(np.mean((line - y) ** 2))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_files_account_for_every_record(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    rows = load_delivered_files(spark, write_delivered_files(source)).collect()
    records = jobs.workspace(spark, source).table("landing_records")
    assert len(rows) == records.select("file_id").distinct().count()
    assert all(r.data_records == r.rejected_records + r.invalid_id_records + r.staged_records for r in rows)
    assert all(r.fact_rows >= r.staged_records for r in rows)
    assert sum(r.rejected_records for r in rows) == jobs.staging_rejects(spark, source).count()
    assert sum(r.fact_rows for r in rows) == spark.table("wine_delivered.reviews").count()


def test_delivered_files_exploration_counts(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    (row,) = explore_delivered_files(spark, write_delivered_files(source), f"{tmp_path}/charts").collect()
    clean = spark.table("wine_delivered_exploration.clean_reviews")
    assert row.rows_read == jobs.inferred_file_read(spark, source).count()
    assert row.clean_rows == clean.count() == row.rows_read - row.duplicate_rows
    assert row.capped_rows == clean.where("price <= 73").count() and row.remaining_nulls == 0
    assert {r.status for r in spark.table("wine_delivered_exploration.charts").collect()} == {"written"}
