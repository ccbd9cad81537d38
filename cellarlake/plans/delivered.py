"""Delivered files from end to end: into a warehouse of their own, and through the exploration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.operators.cleaning import cap_outliers
from cellarlake.plans.exploration import PRICE_CAP, deduplicated_rows, fill_missing
from cellarlake.plans.exploration_reports import chart_tables, country_variety_subset
from cellarlake.plans.landing_load import load_landing_files
from cellarlake.plans.loads import warehouse_full_load
from cellarlake.plans.warehouse import build_warehouse
from cellarlake.schemas import SOURCE_FIELDS
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.catalog import replace_table, write_reports
from cellarlake.sources.delimited import read_delivered_files
from cellarlake.sources.landing import header_bound_records
from cellarlake.sources.lines import id_is_valid

DELIVERED_DB = "wine_delivered"


def load_delivered_files(spark: SparkSession, paths: Sequence[str] | str, database: str = DELIVERED_DB) -> DataFrame:
    """Replace the warehouse ``database`` by the review files at ``paths``; per file, what became of each record.

    Records are accepted or rejected by the positional load, whose tables go
    to ``<database>_landing``; accepted ones with an invalid id are deleted.
    ``fact_rows`` exceeds ``staged_records`` where a taster has several handles.
    """
    landing_records = reliable_checkpoint(read_delivered_files(spark, paths), "delivered_records")
    staged, rejected = load_landing_files(spark, landing_records, f"{database}_landing")
    lines = staged.withColumnRenamed("record_no", "line_no")
    warehouse = build_warehouse(lines)
    warehouse_full_load(spark, lines, database, built=warehouse)
    count = lambda condition: F.count_if(condition)
    files = landing_records.select("file_id", "record_no").distinct()
    parts = (
        files.groupBy("file_id").agg(count(F.col("record_no") > 0).alias("data_records")),
        rejected.groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected_records")),
        staged.groupBy("file_id").agg(count(~id_is_valid()).alias("invalid_id_records"),
                                      count(id_is_valid()).alias("staged_records")),
        warehouse.reviews.groupBy("file_id").agg(F.count(F.lit(1)).alias("fact_rows")),
    )
    account = parts[0]
    for part in parts[1:]:
        account = account.join(part, "file_id", "left")
    return account.fillna(0)


def explore_delivered_files(
    spark: SparkSession, paths: Sequence[str] | str, chart_folder: str, database: str = DELIVERED_DB, cap: float = PRICE_CAP
) -> DataFrame:
    """Clean the review files at ``paths``, write the clean table and every chart's data, and return one row of counts.

    The clean table is ``<database>_exploration.clean_reviews``; charts go to
    folders of their own in ``chart_folder``, and what became of each is in
    ``<database>_exploration.charts``.
    """
    records = reliable_checkpoint(header_bound_records(read_delivered_files(spark, paths)).select(*SOURCE_FIELDS), "header_bound")
    distinct = reliable_checkpoint(deduplicated_rows(records), "deduplicated_rows")
    clean = replace_table(fill_missing(distinct), f"{database}_exploration.clean_reviews")
    replace_table(write_reports(spark, chart_tables(clean), chart_folder), f"{database}_exploration.charts")
    read = records.agg(F.count(F.lit(1)).alias("rows_read"))
    medians = distinct.agg(*(F.percentile(c, F.lit(0.5)).alias(f"median_{c}") for c in ("price", "points")))
    missing = sum(F.count_if(F.col(c).isNull()) for c in clean.columns)
    counts = clean.agg(F.count(F.lit(1)).alias("clean_rows"), missing.alias("remaining_nulls"))
    rows = lambda frame, name: frame.agg(F.count(F.lit(1)).alias(name))
    malbec = country_variety_subset(clean)
    summary = read.join(medians).join(counts).join(rows(cap_outliers(clean, "price", cap), "capped_rows"))
    summary = summary.join(rows(malbec, "malbec_rows")).join(rows(cap_outliers(malbec, "price", cap), "capped_malbec_rows"))
    return summary.select(
        "rows_read", (F.col("rows_read") - F.col("clean_rows")).alias("duplicate_rows"), "median_price", "median_points",
        "clean_rows", "remaining_nulls", "capped_rows", "malbec_rows", "capped_malbec_rows",
    )
