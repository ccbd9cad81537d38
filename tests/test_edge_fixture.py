"""Worked answers on the ten edge rows, for both pipelines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarlake.plans import exploration as ex
from cellarlake.plans import exploration_reports as er
from cellarlake.plans import warehouse_reports as wr
from cellarlake.plans.warehouse import build_warehouse
from cellarlake.sources.lines import staging_lines

from .fixtures import edge_lines


@pytest.fixture(scope="module")
def lines(spark):
    return edge_lines(spark)


@pytest.fixture(scope="module")
def wh(lines):
    return build_warehouse(lines)


@pytest.fixture(scope="module")
def clean(lines):
    return ex.clean_reviews(lines).cache()


def test_staging_and_dimension_sizes(lines, wh):
    assert staging_lines(lines).count() == 9
    sizes = [wh.countries.count(), wh.provinces.count(), wh.regions.count(), wh.varieties.count(),
             wh.tasters.count(), wh.wineries.count()]
    assert sizes == [2, 2, 2, 4, 4, 4]
    assert wh.reviews.count() == 11
    assert sorted(r.name for r in wh.countries.collect()) == ["ARGENTINA", "US"]
    assert "ROSE" in {r.name for r in wh.varieties.collect()}
    ids = [r.review_id for r in wh.reviews.collect()]
    assert sorted(ids) == list(range(1, 12))


def test_warehouse_reports(wh):
    assert [tuple(r) for r in wr.top_countries(wh).collect()] == [("US", 5), ("ARGENTINA", 4)]
    assert [tuple(r) for r in wr.top_varieties_in_region(wh).collect()] == [("ROSE", 4), ("Syrah", 1)]
    assert [tuple(r) for r in wr.avg_price_by_points(wh).collect()] == [(None, "0.00"), (87, "10.01")]
    assert [tuple(r) for r in wr.priciest_tasters(wh).collect()] == [
        ("Ana", "413.33", 3), ("Bo", "10.01", 4), ("Cy", "0.00", 1)
    ]
    assert [tuple(r) for r in wr.top_varieties_in_country(wh).collect()] == [("Malbec", 3), ("Malbec-Merlot", 1)]
    assert [tuple(r) for r in wr.wineries_by_variety_range(wh).collect()] == [("Alto", 2)]
    assert [tuple(r) for r in wr.best_wine_per_winery(wh).collect()] == [
        ("Alto", "T2", 90, "1,200.00"), ("Alto", "T1", 90, "20.00"), ("Alto", "T1", 90, "20.00")
    ]


def test_cleaning_counts(lines, clean):
    dup = ex.duplicate_count(lines).first()
    assert (dup.rows_before, dup.duplicates, dup.rows_after) == (10, 1, 9)
    assert clean.count() == 9 and len(clean.columns) == 13
    nulls = clean.select(sum(F.count_if(F.col(c).isNull()) for c in clean.columns).alias("n")).first().n
    assert nulls == 0
    med = ex.imputation_medians(lines).first()
    assert (med.median_price, med.median_points) == (pytest.approx(10.01), pytest.approx(87.5))
    assert ex.cap_outliers(clean).count() == 8


def test_exploration_reports(clean):
    summary = er.score_summary(clean).first()
    assert (summary.review_count, summary.median_points, summary.label) == (3, 90.0, "Mediana: 90.0")
    bins = er.score_histogram(clean).orderBy("bin").collect()
    assert bins[0].lo == 88.0 and bins[-1].hi == 95.0 and sum(b.review_count for b in bins) == 3
    box = er.price_box(clean).first()
    assert box.lower_whisker == pytest.approx(10.01) and box.upper_whisker == pytest.approx(73.0)
    assert (box.q1, box.median, box.q3) == (pytest.approx(15.005), pytest.approx(20.0), pytest.approx(46.5))
    assert er.price_box_outliers(clean).count() == 0
    ratios = {r.country: (round(r.mean_ratio, 6), r.label) for r in er.value_by_country(clean).collect()}
    assert ratios == {
        "US": (8.627606, "8.63"),
        "N/A - Desconocido": (8.4, "8.40"),
        "Argentina": (5.06533, "5.07"),
        # 90 / 1200 is stored as 0.07499999..., so the two-decimal label is 0.07.
        " argentina ": (0.075, "0.07"),
    }
    order = [(r.position, r.taster, r.review_count) for r in er.taster_price_box(clean).collect()]
    assert order == [(1, "Ana", 3), (2, "Cy", 3), (3, "Bo", 2)]
