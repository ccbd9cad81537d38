"""Every query with reference SQL returns the same rows as the SQL run in DuckDB.

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from cellarlake import jobs
from cellarlake.plans import exploration_sql as xs
from cellarlake.plans import merge_sql as ms
from cellarlake.plans import staging_sql as ss
from cellarlake.plans import tasting_insights_sql as ts
from cellarlake.plans import warehouse_sql as ws

from .compare import assert_same_rows
from .conftest import duck_for

CASES = {
    "wine_vintage_trends": ts.WINE_VINTAGE_TRENDS_SQL,
    "review_version_history": ss.REVIEW_VERSION_HISTORY_SQL,
    "best_buys": xs.BEST_BUYS_SQL,
    "known_reviews_by_file": xs.KNOWN_REVIEWS_BY_FILE_SQL,
    "origin_breadth": ws.ORIGIN_BREADTH_SQL,
    "value_box_by_country": xs.VALUE_BOX_SQL,
    "build_countries": ws.BUILD_COUNTRIES_SQL,
    "build_provinces": ws.BUILD_PROVINCES_SQL,
    "build_regions": ws.BUILD_REGIONS_SQL,
    "build_varieties": ws.BUILD_VARIETIES_SQL,
    "build_tasters": ws.BUILD_TASTERS_SQL,
    "build_wineries": ws.BUILD_WINERIES_SQL,
    "build_reviews_fact": ws.FACT_ROWS_SQL,
    "top_countries": ws.TOP_COUNTRIES_SQL,
    "top_varieties_in_region": ws.TOP_VARIETIES_IN_REGION_SQL,
    "avg_price_by_points": ws.AVG_PRICE_BY_POINTS_SQL,
    "priciest_tasters": ws.PRICIEST_TASTERS_SQL,
    "top_varieties_in_country": ws.TOP_VARIETIES_IN_COUNTRY_SQL,
    "wineries_by_variety_range": ws.WINERIES_BY_VARIETY_RANGE_SQL,
    "best_wine_per_winery": ws.BEST_WINE_PER_WINERY_SQL,
    "province_variety_counts": ws.PROVINCE_VARIETY_COUNTS_SQL,
    "winery_scorecard": ws.WINERY_SCORECARD_SQL,
    "taster_fanout": ws.TASTER_FANOUT_SQL,
    "regionless_reviews": ws.REGIONLESS_REVIEWS_SQL,
    "review_flat_view": ws.REVIEW_FLAT_VIEW_SQL,
    "exploration_clean": xs.EXPLORATION_CLEAN_SQL,
    "imputation_medians": xs.IMPUTATION_MEDIANS_SQL,
    "duplicate_count": xs.DUPLICATE_COUNT_SQL,
    "cleaning_stage_shapes": xs.CLEANING_STAGE_SHAPES_SQL,
    "null_profile": xs.NULL_PROFILE_SQL,
    "price_parse_profile": xs.PRICE_PARSE_PROFILE_SQL,
    "points_parse_profile": xs.POINTS_PARSE_PROFILE_SQL,
    "price_points_scatter": xs.PRICE_POINTS_SCATTER_SQL,
    "price_points_fit": xs.PRICE_POINTS_FIT_SQL,
    "price_points_fit_by_country": xs.PRICE_POINTS_FIT_BY_COUNTRY_SQL,
    "price_points_band": xs.PRICE_POINTS_BAND_SQL,
    "score_histogram": xs.SCORE_HISTOGRAM_SQL,
    "capped_price_histogram": xs.CAPPED_PRICE_HISTOGRAM_SQL,
    "score_kde": xs.SCORE_KDE_SQL,
    "score_summary": xs.SCORE_SUMMARY_SQL,
    "price_box": xs.PRICE_BOX_SQL,
    "price_box_outliers": xs.PRICE_BOX_OUTLIERS_SQL,
    "price_strip": xs.PRICE_STRIP_SQL,
    "value_by_country": xs.VALUE_BY_COUNTRY_SQL,
    "variety_value_ranking": xs.VARIETY_VALUE_RANKING_SQL,
    "taster_price_box": xs.TASTER_PRICE_BOX_SQL,
    "taster_price_outliers": xs.TASTER_PRICE_OUTLIERS_SQL,
    "taster_score_profile": xs.TASTER_SCORE_PROFILE_SQL,
    "points_distribution_by_country": xs.POINTS_DISTRIBUTION_BY_COUNTRY_SQL,
    "price_cap_share_by_country": xs.PRICE_CAP_SHARE_BY_COUNTRY_SQL,
    "price_iqr_fence": xs.PRICE_IQR_FENCE_SQL,
    "country_price_box": xs.COUNTRY_PRICE_BOX_SQL,
    "country_price_outliers": xs.COUNTRY_PRICE_OUTLIERS_SQL,
    "collation_collisions": ss.COLLATION_COLLISIONS_SQL,
    "invalid_id_quarantine": ss.INVALID_ID_QUARANTINE_SQL,
    "source_id_conflicts": ss.SOURCE_ID_CONFLICTS_SQL,
    "review_upsert_latest": ss.REVIEW_UPSERT_LATEST_SQL,
    "feed_file_reconciliation": ss.FEED_FILE_RECONCILIATION_SQL,
    "landing_encoding_check": ss.LANDING_ENCODING_CHECK_SQL,
    "audit_constraints": ws.AUDIT_CONSTRAINTS_SQL,
    "sender_delivery_profile": ss.SENDER_DELIVERY_PROFILE_SQL,
    "warehouse_value_by_country": ws.WAREHOUSE_VALUE_BY_COUNTRY_SQL,
    "taster_handle_changes": ss.TASTER_HANDLE_CHANGES_SQL,
    "vintage_profile": ts.VINTAGE_PROFILE_SQL,
    "variety_note_terms": ts.VARIETY_NOTE_TERMS_SQL,
    "price_outliers_over_time": xs.PRICE_OUTLIERS_OVER_TIME_SQL,
    "new_dimension_members": ms.NEW_DIMENSION_MEMBERS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, source)
    if name in ("build_reviews_fact", "review_flat_view"):
        result = result.drop("review_id")
    assert_same_rows(result, duck_for(source).execute(CASES[name]))
