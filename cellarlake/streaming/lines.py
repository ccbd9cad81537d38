"""Streaming jobs over arriving lines: staging, counts, re-sends and arrival profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarlake.functions.text import comparison_key, upper_key
from cellarlake.schemas import CONTENT_FIELDS, SOURCE_FIELDS
from cellarlake.sources.lines import id_is_valid
from cellarlake.streaming.common import latest_rows, run_append_query, run_update_query, unique_arrivals

_DAY_MICROS = 86400 * 1000000


def _utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def start_staging(lines: DataFrame, staging_path: str, quarantine_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Append valid lines to the staging folder and invalid ones to the quarantine.

    Both sinks are exactly-once file sinks with their own checkpoints, so a
    restart resumes after the last committed batch.
    """
    unique = unique_arrivals(lines)
    columns = ["file_id", "line_no", "received_at", *SOURCE_FIELDS]
    valid = unique.where(id_is_valid()).select(*columns)
    invalid = unique.where(~id_is_valid()).select(*columns)
    return [
        run_append_query(valid, staging_path, f"{checkpoint}/staging"),
        run_append_query(invalid, quarantine_path, f"{checkpoint}/quarantine"),
    ]


def start_country_counts(lines: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Running line counts per exact country spelling of valid lines."""
    unique = unique_arrivals(lines).where(id_is_valid())
    keyed = unique.select(upper_key("country").alias("country_s")).where(F.col("country_s") != "")
    counts = keyed.groupBy("country_s").agg(F.count(F.lit(1)).alias("line_count"))
    return run_update_query(counts, output_path, checkpoint)


def country_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Current counts per country, spellings merged ignoring case and accents."""
    per_spelling = latest_rows(spark, output_path, ["country_s"])
    return per_spelling.groupBy(comparison_key(F.col("country_s")).alias("_g")).agg(
        F.min("country_s").alias("country"), F.sum("line_count").cast("bigint").alias("line_count")
    ).drop("_g")


def content_key(columns=CONTENT_FIELDS) -> Column:
    """SHA-256 of a review's content fields; NULL and '' stay distinct.

    The state of the re-send detector holds this 32-byte key per distinct
    content instead of the text itself.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def start_resend_detection(lines: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Per content: the first received copy and the number of copies."""
    unique = unique_arrivals(lines)
    first = F.min(F.struct("received_at", "file_id", "line_no", "id")).alias("_first")
    agg = unique.groupBy(content_key().alias("content_key")).agg(first, F.count(F.lit(1)).alias("copies"))
    return run_update_query(
        agg.select("content_key", "_first.file_id", "_first.line_no", "_first.id", "_first.received_at", "copies"),
        output_path,
        checkpoint,
    )


def first_copies(spark: SparkSession, output_path: str) -> DataFrame:
    """The kept line of each distinct content, with its copy count."""
    latest = latest_rows(spark, output_path, ["content_key"])
    return latest.select("file_id", "line_no", "id", "copies")


def start_daily_exports(lines: DataFrame, feed_files: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Per export day and file: lines, and lines received a day or more after the day ended.

    The manifest is a static table joined to the stream (broadcast only
    when its measured size allows); late lines are counted, never dropped.
    """
    unique = unique_arrivals(lines)
    files = feed_files.select("file_id", _utc_day(F.col("exported_at")).alias("export_day"))
    joined = unique.join(files, "file_id")
    late_from = F.unix_date(F.col("export_day")).cast("long") * F.lit(_DAY_MICROS) + F.lit(2 * _DAY_MICROS)
    is_late = F.unix_micros(F.col("received_at")) >= late_from
    agg = joined.groupBy("export_day", "file_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(is_late).alias("late_count")
    )
    return run_update_query(agg, output_path, checkpoint)


def daily_exports(spark: SparkSession, output_path: str) -> DataFrame:
    """Lines per export day, on time and late, with the number of files."""
    per_file = latest_rows(spark, output_path, ["export_day", "file_id"])
    return per_file.groupBy("export_day").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        (F.sum("line_count") - F.sum("late_count")).cast("bigint").alias("on_time_count"),
        F.sum("late_count").cast("bigint").alias("late_count"),
        F.count(F.lit(1)).alias("file_count"),
    )


def start_hourly_arrivals(lines: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Lines and invalid ids per one-hour tumbling window of receipt."""
    unique = unique_arrivals(lines)
    agg = unique.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(~id_is_valid()).alias("invalid_id_count")
    )
    return run_update_query(agg.select(F.col("w.start").alias("window_start"), "line_count", "invalid_id_count"), output_path, checkpoint)


def hourly_arrivals(spark: SparkSession, output_path: str) -> DataFrame:
    """Current counts per hour window."""
    return latest_rows(spark, output_path, ["window_start"])
