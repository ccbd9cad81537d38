"""Every version of each source review, when it was current, and what a correction changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlake.schemas import CONTENT_FIELDS
from cellarlake.sources.catalog import merge_latest_into
from cellarlake.sources.lines import id_is_valid

_ORDER = ("received_at", "file_id", "line_no")


def review_versions(lines: DataFrame) -> DataFrame:
    """Versions from the lines of each id in order of receipt; neighbours with equal content are one version."""
    by_id = Window.partitionBy("id").orderBy(*_ORDER)
    content = F.struct(*CONTENT_FIELDS)
    starts = F.lag(F.lit(1)).over(by_id).isNull() | ~content.eqNullSafe(F.lag(content).over(by_id))
    numbered = lines.withColumn("_starts", starts.cast("int")).withColumn("version", F.sum("_starts").over(by_id).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.min("received_at").alias("valid_from"), F.count(F.lit(1)).alias("line_count"), F.first(content).alias("content"))
    by_version = Window.partitionBy("id").orderBy("version")
    before = F.lag("content").over(by_version)
    changed = F.concat_ws(",", *[F.when(~F.col("content")[c].eqNullSafe(F.col("_before")[c]), c) for c in CONTENT_FIELDS])
    return versions.withColumns({"valid_to": F.lead("valid_from").over(by_version), "_before": before}).select(
        "id", "version", "valid_from", "valid_to", "line_count", F.when(F.col("version") > 1, changed).alias("changed_fields"), "content.*")


def extend_history(lines: DataFrame, table: str) -> DataFrame:
    """Add the lines with a valid id to ``table``, each once, and return all versions.

    The table keeps the lines themselves, so any batches in any order, or twice, give the same history.
    """
    columns = ("id", *_ORDER, *CONTENT_FIELDS)
    return review_versions(merge_latest_into(lines.where(id_is_valid()).select(*columns), table, lambda rows: rows.distinct()))
