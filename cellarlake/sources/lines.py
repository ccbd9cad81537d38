"""Review lines as logged by the landing service.

Each row is one data line of a delivered file with its 14 fields as text,
plus ``file_id``, ``line_no`` and ``received_at``.  A line can be logged
twice; both copies are identical, so ``(file_id, line_no)`` identifies a
line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.functions.parsing import is_digits
from cellarlake.operators.cleaning import delete_invalid_ids
from cellarlake.schemas import LINE_KEY


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def unique_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Each line once, with its key and ``columns`` (all columns if none are named).

    Copies logged twice are identical, so a plain distinct keeps one of them;
    it hashes rows and, unlike a distinct over the key alone, never sorts them.
    """
    return (lines.select(*LINE_KEY, *columns) if columns else lines).distinct()


def id_is_valid(col: str = "id"):
    """The warehouse rule for source ids: only ASCII digits, untrimmed."""
    return F.coalesce(is_digits(F.col(col)), F.lit(False))


def staging_lines(lines: DataFrame, *columns: str, deduplicate: bool = True) -> DataFrame:
    """Lines the warehouse keeps: a valid id, each line once, with its key, id and ``columns`` (all if none are named).

    Pass ``deduplicate=False`` when only distinct values are needed, since
    repeated copies cannot change a distinct.
    """
    kept = delete_invalid_ids(lines, "id")
    if columns:
        kept = kept.select(*LINE_KEY, "id", *columns)
    return unique_lines(kept) if deduplicate else kept


def invalid_id_lines(lines: DataFrame) -> DataFrame:
    """Lines the warehouse load deletes, with the reason.

    ``empty`` for a NULL or '' id, ``non_digit`` for any other character than
    an ASCII digit (no trimming, so ' 12' and '12a' qualify).
    """
    once = unique_lines(lines, "id")
    reason = F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("empty")).otherwise(F.lit("non_digit"))
    return once.where(~id_is_valid()).select(*LINE_KEY, "id", reason.alias("reason"))


