"""Jobs that write the landing-side tables: staging, quarantines and keyed latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.plans.exploration import cleaning_stage_shapes, clean_reviews
from cellarlake.plans.staging_reports import latest_per_id
from cellarlake.sources.catalog import merge_latest_into, replace_table
from cellarlake.sources.landing import positional_records, reject_reason
from cellarlake.sources.lines import invalid_id_lines
from cellarlake.schemas import SOURCE_FIELDS
from cellarlake.session import reliable_checkpoint

LANDING_DB = "wine_landing"
EXPLORATION_DB = "wine_exploration"


def load_landing_files(spark: SparkSession, landing_records: DataFrame, database: str = LANDING_DB) -> tuple[DataFrame, DataFrame]:
    """Parse delivered records by position into ``staging`` and quarantine the rest.

    Records are parsed once and materialised; accepted records go to
    ``<database>.staging`` (14 text fields by position) and rejected ones to
    ``<database>.staging_rejects`` with field count, reason and raw bytes.
    Returns both written tables.
    """
    parsed = positional_records(landing_records).select(
        "*", reject_reason(F.col("fields"), F.col("field_count")).alias("reason")
    )
    parsed = reliable_checkpoint(parsed, "landing_parsed")
    accepted = parsed.where(F.col("reason").isNull()).select(
        "file_id", "record_no", *[F.col("fields")[i].alias(n) for i, n in enumerate(SOURCE_FIELDS)]
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_id", "record_no", "field_count", "reason", "raw")
    return replace_table(accepted, f"{database}.staging"), replace_table(rejected, f"{database}.staging_rejects")


def quarantine_invalid_ids(lines: DataFrame, database: str = LANDING_DB) -> DataFrame:
    """Write the lines the warehouse deletes to ``<database>.invalid_id_quarantine``."""
    return replace_table(invalid_id_lines(lines), f"{database}.invalid_id_quarantine")


def merge_latest_reviews(lines: DataFrame, database: str = LANDING_DB) -> DataFrame:
    """Merge lines into ``<database>.latest_reviews``, one current version per source id."""
    return merge_latest_into(latest_per_id(lines), f"{database}.latest_reviews", latest_per_id)


def write_clean_reviews(
    spark: SparkSession, lines: DataFrame, database: str = EXPLORATION_DB, clean: DataFrame | None = None
) -> DataFrame:
    """Write the cleaned frame and its cleaning report; return the cleaned table.

    ``<database>.cleaning_report`` holds rows, columns and missing cells per
    stage, which also gives the duplicate count (read minus deduplicated
    rows) and the cells left missing after filling.  Pass ``clean`` to write
    a cleaned frame already built from the same lines.
    """
    replace_table(cleaning_stage_shapes(lines), f"{database}.cleaning_report")
    frame = clean if clean is not None else clean_reviews(lines)
    return replace_table(frame, f"{database}.clean_reviews")
