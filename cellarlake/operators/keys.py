"""Surrogate keys.

``assign_surrogate_keys`` numbers rows 1..n in a given order without moving
all rows into one task: rows are range-partitioned and sorted on the order
keys, materialised in the checkpoint folder (range boundaries are sampled, so
they must not be recomputed), and each partition adds the row count of the
partitions before it.  Only one row per partition reaches the small offsets
table, which is broadcast back.

``append_keys_after`` numbers new rows after the current maximum of a table,
the way an auto-increment column continues.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlake.session import reliable_checkpoint


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _partition_offsets(tagged: DataFrame) -> DataFrame:
    """Per partition: its first position and the rows of all partitions before it.

    The table has one row per partition (bounded by the partition count,
    not the data), so it is computed once and kept as a local relation;
    readers of the keyed rows never rescan them to recompute it.
    """
    counts = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
        .orderBy("_part")
        .collect()
    )
    rows, before = [], 0
    for r in counts:
        rows.append((r["_part"], r["_first"], before))
        before += r["_rows"]
    schema = "_part int, _first bigint, _before bigint"
    return tagged.sparkSession.createDataFrame(rows, schema)


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start``, ``start + 1``, ... in ``order_by`` order.

    Rows that tie on every order key get distinct numbers in an unspecified
    order, so pass a full natural key.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_columns(order_by)
    columns = df.columns
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = reliable_checkpoint(
        ranged.select(
            *columns,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    offsets = _partition_offsets(tagged)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.lit(start) + F.col("_before") + F.col("_pos") - F.col("_first")).cast("bigint").alias(key),
        *columns,
    )


def number_rows(df: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Add ``key`` numbering the rows ``start``, ``start + 1``, ... in no particular order.

    The rows keep their partitioning (no shuffle): they are materialised with
    their partition and position, and each partition adds the row count of
    the partitions before it.
    """
    columns = df.columns
    tagged = reliable_checkpoint(
        df.select(*columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")),
        "numbered",
    )
    offsets = _partition_offsets(tagged)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.lit(start) + F.col("_before") + F.col("_pos") - F.col("_first")).cast("bigint").alias(key),
        *columns,
    )


def append_keys_after(
    existing: DataFrame,
    new_rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number ``new_rows`` after the largest ``key`` of ``existing`` (or from 1)."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    numbered = assign_surrogate_keys(new_rows, "_k", order_by, start=1)
    return numbered.select((F.col("_k") + top.scalar()).cast("bigint").alias(key), *new_rows.columns)
