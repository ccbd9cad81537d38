"""Relational operators: collated distincts, lookups, top-k and group ranking."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellarlake.functions.text import comparison_key

#: Short hashes that are broadcast at most, and how many of them a row is compared with.
MOST_HASHES, HASHES_A_PAGE = 1 << 25, 32


def canonical_spellings(
    df: DataFrame,
    value: str,
    scope: Sequence[str] = (),
    kept: str = "kept",
) -> DataFrame:
    """Map every distinct spelling to the smallest spelling that collates equal.

    A binary distinct runs first, so only distinct spellings (never rows) are
    grouped under the collation.  Returns ``value, *scope, kept``.
    """
    spellings = df.select(value, *scope).distinct()
    group = Window.partitionBy(comparison_key(F.col(value)), *scope)
    return spellings.select(value, *scope, F.min(value).over(group).alias(kept))


def distinct_values(df: DataFrame, cols: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Distinct tuples of ``cols`` under the collation, each shown by its smallest spelling.

    ``scope`` columns are compared exactly.  Every returned column keeps the
    smallest spelling of its group in code-point order.
    """
    keys = [comparison_key(F.col(c)) for c in cols]
    return (
        df.select(*cols, *scope)
        .distinct()
        .groupBy(*keys, *scope)
        .agg(*[F.min(c).alias(c) for c in cols])
        .select(*cols, *scope)
    )


def insert_ignore(existing: DataFrame, incoming: DataFrame, unique: Sequence[str] | None) -> DataFrame:
    """Rows of ``incoming`` that a table with the unique key ``unique`` takes (all rows without a key).

    Text compares ignoring case and accents.  Of incoming rows with equal keys
    the smallest is taken, and none if the table has the key; a key with a
    NULL part equals no other.
    """
    if not unique:
        return incoming
    is_text = {f.name: isinstance(f.dataType, StringType) for f in incoming.schema}
    key = lambda c: comparison_key(c) if is_text[c] else F.col(c)
    keys = [f"_key{i}" for i in range(len(unique))]
    keyed = lambda df: df.select("*", *(key(c).alias(k) for c, k in zip(unique, keys)))
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in unique))
    others = [c for c in incoming.columns if c not in unique]
    first = keyed(incoming.where(complete)).groupBy(*keys).agg(F.min(F.struct(*unique, *others)).alias("_row"))
    fresh = first.join(keyed(existing.select(*unique)).select(*keys), keys, "left_anti").select("_row.*")
    return fresh.select(*incoming.columns).unionByName(incoming.where(~complete))


def count_by(df: DataFrame, keys: Sequence[str], col: str | None = None, alias: str = "review_count") -> DataFrame:
    """Count of non-NULL ``col`` (or of rows) per group."""
    measure = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(alias))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; callers put a unique tie-breaker last."""
    return df.orderBy(*order).limit(k)


def top_ranked_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """Rows whose rank within their group is at most ``n``; ties are kept."""
    rank = F.rank().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def keep_top_groups(
    df: DataFrame,
    col: str,
    k: int,
    ranked_on: DataFrame | None = None,
    exclude: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``col`` is among the ``k`` most frequent values, and the ranking.

    Frequencies come from ``ranked_on`` (default ``df``); ties go to the
    smaller value in code-point order.  The ranking (``col, position,
    review_count``) has at most ``k`` rows and is broadcast for the semi-join.
    """
    base = ranked_on if ranked_on is not None else df
    if exclude is not None:
        base = base.where(~F.col(col).eqNullSafe(exclude))
    counts = base.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("review_count"))
    top = counts.orderBy(F.col("review_count").desc(), F.col(col).asc()).limit(k)
    ranking = top.select(
        col,
        F.row_number().over(Window.orderBy(F.col("review_count").desc(), F.col(col).asc())).cast("int").alias("position"),
        "review_count",
    )
    return df.join(F.broadcast(ranking.select(col)), col, "left_semi"), ranking


def join_listed(rows: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    """``rows.join(keys, column, how)`` for ``left_semi`` or ``left_anti``, moving only rows that seem to have a key.

    For wide rows.  A short hash of every key is broadcast; rows without a
    match are settled where they are, the others by the join itself.  Beyond
    ``MOST_HASHES`` keys, all rows are joined.
    """
    n = keys.count()
    if n > MOST_HASHES:
        return rows.join(keys, column, how)
    page = F.pmod(F.xxhash64(column), F.lit(n // HASHES_A_PAGE + 1))
    short = F.shiftright(F.xxhash64(column), 32).cast("int")
    hashes = keys.groupBy(page.alias("_page")).agg(F.collect_set(short).alias("_hashes"))
    seems_listed = F.coalesce(F.array_contains("_hashes", short), F.lit(False))
    marked = rows.withColumn("_page", page).join(F.broadcast(hashes), "_page", "left").select(*rows.columns, seems_listed.alias("_listed"))
    joined = marked.where("_listed").drop("_listed").join(keys, column, how).select(rows.columns)
    return joined if how == "left_semi" else marked.where("NOT _listed").drop("_listed").unionByName(joined)
