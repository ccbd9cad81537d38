"""Bounded-memory frequency summaries.

``heavy_hitters`` runs the mergeable frequent-items summary (Misra-Gries)
inside each partition over Arrow batches, keeping at most ``counters``
entries, so a task's memory does not grow with its input.  Partition
summaries are merged by adding counters, which keeps the error bound of
``N / (counters + 1)`` per spelling; spellings are then grouped under the
case- and accent-insensitive collation in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.text import comparison_key


def _summarise(column: str, counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({column: summary.index.astype(str), "estimate": summary.values.astype("int64")})

    return run


def frequent_items(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Per distinct value of ``column``: a count that is low by at most N / (counters + 1)."""
    summaries = df.select(column).mapInPandas(_summarise(column, counters), f"{column} string, estimate long")
    return summaries.groupBy(column).agg(F.sum("estimate").alias("estimate"))


def heavy_hitters(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Approximate counts of the frequent values, grouped under the collation.

    Returns ``column`` (the smallest spelling of the group) and ``line_count``.
    """
    items = frequent_items(df, column, counters)
    return items.groupBy(comparison_key(F.col(column)).alias("_g")).agg(
        F.min(column).alias(column),
        F.sum("estimate").cast("bigint").alias("line_count"),
    ).drop("_g")
