"""Exact quantiles of columns with many distinct values.

``percentile`` keeps every distinct value of a group in one buffer.  Here each
wanted position is closed in on instead: the range that holds it is cut into
buckets, the buckets are counted, and the one that contains the position is the
next range, until a single value is left.  A round reads only what lies in the
current ranges and returns a few numbers per range, so no task or row ever holds
a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlake.session import reliable_checkpoint

BUCKETS = 1024


def _at_positions(values: DataFrame, wanted: DataFrame) -> DataFrame:
    """``group, position, x``: the value at each position (from 0) of a group's sorted values.

    ``values`` has ``group, x, n`` (times the value occurs), ``wanted`` has ``group, position, low, high, before``:
    the range that holds the position, and how many values lie below it.
    """
    found = []
    while True:
        wanted = reliable_checkpoint(wanted, "quantile_ranges")
        found.append(wanted.where("low = high").select("group", "position", F.col("low").alias("x")))
        wanted = wanted.where("low < high")
        if wanted.isEmpty():
            return reduce(DataFrame.unionByName, found)
        ranges = wanted.select("group", "low", "high").distinct()
        share = (F.col("x") - F.col("low")) / (F.col("high") - F.col("low"))
        bucket = F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1)).alias("bucket")
        keys = ["group", "low", "high"]
        counted = values.join(ranges, "group").where("x BETWEEN low AND high").groupBy(*keys, bucket).agg(
            F.sum("n").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"))
        up_to = F.sum("n").over(Window.partitionBy(*keys).orderBy("bucket"))
        counted = counted.select(*keys, "least", "most", "n", up_to.alias("up_to"))
        inside = F.col("position") - F.col("before")
        wanted = wanted.join(counted, keys).where((inside < F.col("up_to")) & (inside >= F.col("up_to") - F.col("n"))).select(
            "group", "position", F.col("least").alias("low"), F.col("most").alias("high"),
            (F.col("before") + F.col("up_to") - F.col("n")).alias("before"))


def exact_quantiles(df: DataFrame, column: str, shares: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Per group (NULL is one): ``n`` values and ``quantiles``, an array in the order of ``shares``.

    Equal to ``percentile`` (linear between neighbours).  NULL values are
    ignored, and groups without others are left out.  Values must be finite.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    rows = df.select(group.alias("group"), F.col(column).cast("double").alias("x")).where("x IS NOT NULL")
    values = reliable_checkpoint(rows.groupBy("group", "x").agg(F.count(F.lit(1)).alias("n")), "value_counts")
    groups = values.groupBy("group").agg(F.sum("n").alias("total"), F.min("x").alias("low"), F.max("x").alias("high"))
    place = [(F.col("total") - 1) * F.lit(float(s)) for s in shares]
    positions = F.array_distinct(F.array(*[f(p).cast("bigint") for p in place for f in (F.floor, F.ceil)]))
    wanted = groups.select("group", F.explode(positions).alias("position"), "low", "high", F.lit(0).cast("bigint").alias("before"))
    settled = _at_positions(values, wanted).groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "x"))).alias("at"))
    value = lambda p, f: F.col("at")[f(p).cast("bigint")]
    between = [value(p, F.floor) + (p - F.floor(p)) * (value(p, F.ceil) - value(p, F.floor)) for p in place]
    return groups.join(settled, "group").select(*[F.col("group")[c].alias(c) for c in by], F.col("total").alias("n"), F.array(*between).alias("quantiles"))


def spread_box_stats(df: DataFrame, column: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """The quartiles, whiskers and outlier counts of ``box_stats``, for columns with many distinct values."""
    q1, q3 = F.col("quantiles")[0], F.col("quantiles")[2]
    fences = reliable_checkpoint(exact_quantiles(df, column, (0.25, 0.5, 0.75), by).select(
        *by, "n", q1.alias("q1"), F.col("quantiles")[1].alias("median"), q3.alias("q3"),
        (q1 - whis * (q3 - q1)).alias("low"), (q3 + whis * (q3 - q1)).alias("high")), "box_fences")
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    x = F.col("x")
    ends = df.select(group.alias("group"), F.col(column).cast("double").alias("x")).where(x.isNotNull()).join(
        fences.select(group.alias("group"), "low", "high"), "group").groupBy("group").agg(
        F.min(F.when(x >= F.col("low"), x)).alias("lower_whisker"), F.max(F.when(x <= F.col("high"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("low")) | (x > F.col("high"))).alias("outlier_count"))
    return fences.withColumn("group", group).join(ends, "group").drop("group", "low", "high")
