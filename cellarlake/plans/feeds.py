"""Checks of delivered files against their manifest and their bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.encoding import count_chars_in_range, latin1_text
from cellarlake.functions.text import comparison_key


def feed_file_reconciliation(feed_files: DataFrame, landing_records: DataFrame, lines: DataFrame) -> DataFrame:
    """Per manifest file: records received against records declared, and lateness.

    Received records are the distinct logged line numbers plus the landing
    data records (record 0 is the header).
    """
    logged = lines.groupBy("file_id").agg(F.count_distinct("line_no").alias("_lines"))
    landed = landing_records.where(F.col("record_no") > 0).groupBy("file_id").agg(
        F.count_distinct("record_no").alias("_records")
    )
    joined = feed_files.join(logged, "file_id", "left").join(landed, "file_id", "left")
    received = (F.coalesce(F.col("_lines"), F.lit(0)) + F.coalesce(F.col("_records"), F.lit(0))).cast("bigint")
    status = (
        F.when(F.col("declared_records").isNull(), F.lit("missing_declaration"))
        .when(F.col("declared_records") != received, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    late = (F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("exported_at"))) / F.lit(3600.0 * 1e6)
    return joined.select(
        "file_id",
        "file_name",
        "declared_records",
        received.alias("received_records"),
        status.alias("status"),
        late.cast("double").alias("late_hours"),
    )


def landing_encoding_check(landing_records: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per landed file: declared encoding, byte counts and UTF-8 well-formedness.

    Records end with a CRLF terminator, so no multi-byte character spans two
    records and each file is judged from per-record checks in one
    aggregation, without concatenating its bytes.
    """
    records = landing_records.dropDuplicates(["file_id", "record_no"])
    text = latin1_text(F.col("raw"))
    per_file = records.groupBy("file_id").agg(
        F.sum(F.octet_length(F.col("raw"))).cast("bigint").alias("byte_count"),
        F.sum(count_chars_in_range(text, 0x80, 0xFF)).cast("bigint").alias("high_bytes"),
        F.sum(count_chars_in_range(text, 0x80, 0x9F)).cast("bigint").alias("c1_bytes"),
        F.bool_and(F.is_valid_utf8(F.col("raw").cast("string"))).alias("valid_utf8"),
    )
    return per_file.join(feed_files.select("file_id", F.col("encoding").alias("declared")), "file_id").select(
        "file_id", "declared", "byte_count", "high_bytes", "c1_bytes", "valid_utf8"
    )


def sender_delivery_profile(feed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sending panel: files, late files, mean delay, undeclared files and logged lines.

    Sender names are trimmed and compared ignoring case and accents, shown
    by their smallest spelling.  A file is late when it arrives a day or
    more after its export.  Lines are counted once per (file, line).
    """
    logged = lines.groupBy("file_id").agg(F.count_distinct("line_no").alias("_n"))
    delay = (F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("exported_at"))) / F.lit(3600.0 * 1e6)
    files = feed_files.select("file_id", F.trim(F.col("sender")).alias("sender_s"), delay.alias("_delay"), "declared_records")
    joined = files.join(logged, "file_id", "left")
    return joined.groupBy(comparison_key(F.col("sender_s")).alias("_g")).agg(
        F.min("sender_s").alias("sender"),
        F.count(F.lit(1)).alias("file_count"),
        F.count_if(F.col("_delay") >= 24).alias("late_files"),
        F.avg("_delay").alias("mean_delay_hours"),
        F.count_if(F.col("declared_records").isNull()).alias("undeclared_files"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("logged_lines"),
    ).drop("_g")
