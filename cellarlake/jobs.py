"""One function per named query, each taking ``(spark, source_dir)``.

``source_dir`` holds the Parquet tables (``review_lines.parquet`` and the
others).  Each function returns a DataFrame; jobs that also write tables say
so in their docstring.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from cellarlake.plans import exploration as ex
from cellarlake.plans import exploration_reports as er
from cellarlake.plans import feeds
from cellarlake.plans import staging_reports as sr
from cellarlake.plans import tasting_insights as ti
from cellarlake.plans import warehouse_reports as wr
from cellarlake.plans.audit import audit_constraints as audit_tables
from cellarlake.plans.known_reviews import account_for_reviews
from cellarlake.plans.landing_load import (
    load_landing_files,
    merge_latest_reviews,
    quarantine_invalid_ids,
    write_clean_reviews,
)
from cellarlake.plans.load_history import load_history, merge_months, open_history
from cellarlake.plans.loads import warehouse_full_load as load_warehouse
from cellarlake.plans.merge import DIMENSIONS, growth, merge_new_files, open_warehouse
from cellarlake.plans.monthly_reports import merge_report_months, open_reports
from cellarlake.plans.new_members import new_dimension_members as find_new_members
from cellarlake.plans.version_history import extend_history
from cellarlake.session import reliable_checkpoint, scratch_path
from cellarlake.sources.catalog import replace_table, reset_database, save_tables, write_reports
from cellarlake.sources.delimited import infer_column_types
from cellarlake.sources.landing import header_bound_records
from cellarlake.workspace import workspace

def folder_database(prefix: str, source_dir: str) -> str:
    """The database that grows with one source folder: ``prefix`` and a checksum of the folder's path."""
    return f"{prefix}_{zlib.crc32(source_dir.rstrip('/').encode()):08x}"


def _wh(spark: SparkSession, source_dir: str):
    return workspace(spark, source_dir).warehouse()


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return workspace(spark, source_dir).clean()


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return workspace(spark, source_dir).lines


# Warehouse dimensions and fact table.

def build_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country dimension."""
    return _wh(spark, source_dir).countries


def build_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Province dimension, scoped by country."""
    return _wh(spark, source_dir).provinces


def build_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension, scoped by province."""
    return _wh(spark, source_dir).regions


def build_varieties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variety dimension."""
    return _wh(spark, source_dir).varieties


def build_tasters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taster dimension: one row per (name, handle)."""
    return _wh(spark, source_dir).tasters


def build_wineries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winery dimension."""
    return _wh(spark, source_dir).wineries


def build_reviews_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact table with review ids."""
    return _wh(spark, source_dir).tables()["reviews"]


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint violations of the warehouse tables."""
    return audit_tables(_wh(spark, source_dir).tables())


# Warehouse reports.

def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.top_countries(_wh(spark, source_dir))


def top_varieties_in_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.top_varieties_in_region(_wh(spark, source_dir))


def avg_price_by_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.avg_price_by_points(_wh(spark, source_dir))


def priciest_tasters(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.priciest_tasters(_wh(spark, source_dir))


def top_varieties_in_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.top_varieties_in_country(_wh(spark, source_dir))


def wineries_by_variety_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.wineries_by_variety_range(_wh(spark, source_dir))


def best_wine_per_winery(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.best_wine_per_winery(_wh(spark, source_dir))


def review_flat_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the denormalised review view to ``wine_reports.review_flat``."""
    return replace_table(wr.review_flat_view(_wh(spark, source_dir)), "wine_reports.review_flat")


def province_variety_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.province_variety_counts(_wh(spark, source_dir))


def winery_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.winery_scorecard(_wh(spark, source_dir))


def taster_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.taster_fanout(_wh(spark, source_dir), _lines(spark, source_dir))


def regionless_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.regionless_reviews(_wh(spark, source_dir), _lines(spark, source_dir))


def approx_median_points_by_variety(spark: SparkSession, source_dir: str) -> DataFrame:
    return wr.approx_median_points_by_variety(_wh(spark, source_dir))


# Profiles of the staged lines.

def collation_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sr.collation_collisions(_lines(spark, source_dir))


def approx_distinct_wineries_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return sr.approx_distinct_wineries_by_country(_lines(spark, source_dir))


def approx_heavy_wineries(spark: SparkSession, source_dir: str) -> DataFrame:
    return sr.approx_heavy_wineries(_lines(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sr.null_profile(_lines(spark, source_dir))


def price_parse_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sr.price_parse_profile(_lines(spark, source_dir))


def points_parse_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sr.points_parse_profile(_lines(spark, source_dir))


def invalid_id_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lines with invalid ids to ``wine_landing.invalid_id_quarantine``."""
    return quarantine_invalid_ids(_lines(spark, source_dir))


def source_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sr.source_id_conflicts(_lines(spark, source_dir))


def review_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the lines into the folder's table ``latest_reviews``, keyed by source id; a rerun changes nothing."""
    return merge_latest_reviews(_lines(spark, source_dir), folder_database("wine_landing", source_dir))


# Exploration cleaning.

def exploration_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned frame and its cleaning report to ``wine_exploration``."""
    return write_clean_reviews(spark, _lines(spark, source_dir), clean=_clean(spark, source_dir))


def cleaning_stage_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.cleaning_stage_shapes(_lines(spark, source_dir))


def duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.duplicate_count(_lines(spark, source_dir))


def imputation_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.imputation_medians(_lines(spark, source_dir))


# Exploration charts.

def price_points_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_points_scatter(_clean(spark, source_dir))


def price_points_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_points_fit(_clean(spark, source_dir))


def price_points_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_points_band(_clean(spark, source_dir))


def price_points_fit_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_points_fit_by_country(_clean(spark, source_dir))


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.score_histogram(_clean(spark, source_dir))


def score_kde(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.score_kde(_clean(spark, source_dir))


def score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.score_summary(_clean(spark, source_dir))


def price_box(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_box(_clean(spark, source_dir))


def price_box_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_box_outliers(_clean(spark, source_dir))


def price_strip(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_strip(_clean(spark, source_dir))


def value_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.value_by_country(_clean(spark, source_dir))


def variety_value_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.variety_value_ranking(_clean(spark, source_dir))


def taster_price_box(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.taster_price_box(_clean(spark, source_dir))


def taster_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.taster_price_outliers(_clean(spark, source_dir))


def taster_score_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.taster_score_profile(_clean(spark, source_dir))


def points_distribution_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.points_distribution_by_country(_clean(spark, source_dir))


def price_cap_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_cap_share_by_country(_clean(spark, source_dir))


def price_iqr_fence(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.price_iqr_fence(_clean(spark, source_dir))


def capped_price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.capped_price_histogram(_clean(spark, source_dir))


def country_price_box(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.country_price_box(_clean(spark, source_dir))


def country_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.country_price_outliers(_clean(spark, source_dir))


def approx_price_quartiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return er.approx_price_quartiles_by_country(_clean(spark, source_dir))


# Delivered files.

def feed_file_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = workspace(spark, source_dir)
    return feeds.feed_file_reconciliation(ws.table("feed_files"), ws.table("landing_records"), ws.lines)


def landing_encoding_check(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = workspace(spark, source_dir)
    return feeds.landing_encoding_check(ws.table("landing_records"), ws.table("feed_files"))


def staging_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered files by position into ``wine_landing.staging``; rejects go to quarantine."""
    staged, _ = load_landing_files(spark, workspace(spark, source_dir).table("landing_records"))
    return staged


def staging_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records the positional load rejects, as written to ``wine_landing.staging_rejects``."""
    _, rejected = load_landing_files(spark, workspace(spark, source_dir).table("landing_records"))
    return rejected.drop("raw")


def inferred_file_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records bound to header names, missing tokens as NULL; column types go to ``wine_landing.inferred_types``."""
    records = reliable_checkpoint(header_bound_records(workspace(spark, source_dir).table("landing_records")), "header_bound")
    replace_table(infer_column_types(records.drop("file_id", "record_no")), "wine_landing.inferred_types")
    return records


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the ``wine_warehouse`` database from the review lines; row count per table."""
    ws = workspace(spark, source_dir)
    return load_warehouse(spark, ws.lines, "wine_warehouse", built=ws.warehouse())


def warehouse_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the files not yet loaded into the folder's warehouse; rows per table at its start and added since.

    The warehouse starts from the prior dimensions the first time and is continued from then on.
    """
    ws, database = workspace(spark, source_dir), folder_database("wine_warehouse_merge", source_dir)
    open_warehouse(spark, database, {name: ws.table(f"prior_{name}") for name in DIMENSIONS})
    merge_new_files(spark, ws.lines, database)
    return growth(spark, database)


def warehouse_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grow the folder's second warehouse by the months not yet loaded; what every month added."""
    ws, database = workspace(spark, source_dir), folder_database("wine_warehouse_history", source_dir)
    open_history(spark, database, {name: ws.table(f"prior_{name}") for name in DIMENSIONS})
    merge_months(spark, ws.lines, database)
    return load_history(spark, database)


def warehouse_reports_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the folder's stored reports up to date with its files; every report as it stood after each month."""
    database = folder_database("wine_monthly_reports", source_dir)
    open_reports(spark, database)
    merge_report_months(spark, _lines(spark, source_dir), database)
    columns = ["report", "country", "variety", "taster", "winery", "title", "points", "price", "avg_price", "review_count", "variety_count"]
    return spark.table(f"{database}.monthly_reports").select("load_month", *columns)


def taster_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taster names grouped into identities through shared handles."""
    return sr.taster_identity_components(_lines(spark, source_dir))


def trend_band_bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capped price-on-points trend with a 1,000-replicate bootstrap band."""
    return er.trend_band_bootstrap(_clean(spark, source_dir))


def exploration_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five charts' data sets under a fresh folder; one status row per table."""
    return write_reports(spark, er.chart_tables(_clean(spark, source_dir)), scratch_path(spark, "exploration_reports"))


def warehouse_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the seven warehouse reports as tables of ``wine_reports``; one status row per table."""
    wh = _wh(spark, source_dir)
    reports = {
        "top_countries": wr.top_countries(wh),
        "top_varieties_in_region": wr.top_varieties_in_region(wh),
        "avg_price_by_points": wr.avg_price_by_points(wh),
        "priciest_tasters": wr.priciest_tasters(wh),
        "top_varieties_in_country": wr.top_varieties_in_country(wh),
        "wineries_by_variety_range": wr.wineries_by_variety_range(wh),
        "best_wine_per_winery": wr.best_wine_per_winery(wh),
    }
    reset_database(spark, "wine_reports", replace=False)
    return save_tables(spark, reports, "wine_reports")


def sender_delivery_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery punctuality and completeness per sending panel."""
    ws = workspace(spark, source_dir)
    return feeds.sender_delivery_profile(ws.table("feed_files"), ws.lines)


def warehouse_value_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean points per dollar per warehouse country."""
    return wr.warehouse_value_by_country(_wh(spark, source_dir))


def taster_handle_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasters seen with several handles, with each handle's first and last receipt."""
    return sr.taster_handle_changes(_lines(spark, source_dir))


# Insights into tastings and prices.

def vintage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores and prices by country and vintage."""
    return ti.vintage_profile(_clean(spark, source_dir))


def variety_note_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten words that set each variety's tasting notes apart."""
    return ti.variety_note_terms(_clean(spark, source_dir))


def taster_adjusted_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How generously tasters score, whatever varieties they taste."""
    return ti.taster_adjusted_scores(_clean(spark, source_dir))


def expected_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each priced review's wine should cost, judged by the other reviews."""
    return ti.expected_price(_lines(spark, source_dir))


def price_outliers_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of prices above the interquartile fence and the fixed cap, by month of export."""
    return ti.price_outliers_over_time(_lines(spark, source_dir), workspace(spark, source_dir).table("feed_files"))


def new_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that the lines would add to the prior warehouse, to be looked over before a merge."""
    ws = workspace(spark, source_dir)
    return find_new_members(ws.lines, {name: ws.table(f"prior_{name}") for name in DIMENSIONS})


def known_reviews_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each file's reviews earlier files had brought; the folder's known reviews are kept for later loads."""
    return account_for_reviews(spark, _lines(spark, source_dir), folder_database("wine_known_reviews", source_dir))


def origin_breadth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct wineries, varieties and tasters at every level of origin."""
    return wr.origin_breadth(_wh(spark, source_dir))


def value_box_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles and whiskers of points per dollar per country."""
    return er.value_box_by_country(_clean(spark, source_dir))


def review_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of each source review; the folder's history is kept and extended by later lines."""
    return extend_history(_lines(spark, source_dir), f"{folder_database('wine_landing', source_dir)}.review_lines")


def best_buys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wines of each variety that none beats on score and price."""
    return ti.best_buys(_lines(spark, source_dir))


def wine_vintage_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each wine's score and price moved from one reviewed vintage to the next."""
    return ti.wine_vintage_trends(_lines(spark, source_dir))
