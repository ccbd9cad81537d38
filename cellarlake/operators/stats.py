"""Distribution statistics behind the exploration charts.

Each function returns the numbers a chart shows as a DataFrame.  Global
statistics (a minimum, a median, a fitted slope) are scalar subqueries that
Spark evaluates once and feeds back into the row-level plan, so no row-level
data passes through the driver.  Exact quantiles use ``percentile``, whose
buffer holds one entry per distinct value of a group and merges map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NORMAL_95 = 1.959964


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL."""
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def exact_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the exact median of each column (NULLs ignored) and its value count."""
    aggs = []
    for c in cols:
        aggs.append(F.percentile(F.col(c), F.lit(0.5)).alias(f"median_{c}"))
        aggs.append(F.count(F.col(c)).alias(f"{c}_values"))
    return df.agg(*aggs)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).alias("column_count"))


def count_nulls(df: DataFrame) -> DataFrame:
    """One row: NULL cells per column and in total, in one pass."""
    per_col = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    out = df.agg(*per_col)
    total = sum((F.col(c) for c in df.columns), F.lit(0))
    return out.select("*", total.cast("bigint").alias("total"))


def count_duplicates(df: DataFrame) -> DataFrame:
    """One row: rows before, repeated rows (beyond the first of each) and rows after."""
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("rows_after"))
    before = df.agg(F.count(F.lit(1)).alias("rows_before"))
    return before.select(
        "rows_before",
        (F.col("rows_before") - distinct_rows.scalar()).alias("duplicates"),
        distinct_rows.scalar().alias("rows_after"),
    )


def iqr_fence(df: DataFrame, col: str, k: float = 1.5, cap: float | None = None) -> DataFrame:
    """Quartiles, the upper fence ``q3 + k * IQR`` and the shares of rows above it."""
    x = F.col(col)
    quart = df.agg(F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    q1 = quart.select(F.col("q")[0]).scalar()
    q3 = quart.select(F.col("q")[1]).scalar()
    fence = q3 + F.lit(k) * (q3 - q1)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        q1.alias("q1"),
        q3.alias("q3"),
        fence.alias("fence"),
        F.try_divide(F.count_if(x > fence), F.count(F.lit(1))).cast("double").alias("share_above_fence"),
    ]
    if cap is not None:
        aggs.append(F.try_divide(F.count_if(x > F.lit(cap)), F.count(F.lit(1))).cast("double").alias("share_above_cap"))
    return df.agg(*aggs)


def scatter_density(df: DataFrame, x: str, y: str, count_name: str = "n") -> DataFrame:
    """Each distinct (x, y) pair with the number of rows holding it."""
    return df.groupBy(x, y).agg(F.count(F.lit(1)).alias(count_name))


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` and Pearson's r, per group.

    slope and intercept are NULL when x is constant; r is NULL when x or y is
    constant.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    r = F.when(
        (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")),
    )
    slope_ok = F.col("_sxx") > 0
    return grouped.select(
        *by,
        "n",
        F.when(slope_ok, F.col("slope")).alias("slope"),
        F.when(slope_ok, F.col("intercept")).alias("intercept"),
        r.alias("r"),
    )


def trend_band(df: DataFrame, x: str, y: str, level_z: float = NORMAL_95, grid: int = 100) -> DataFrame:
    """Fitted line and heteroskedasticity-robust confidence band on a grid over x.

    With residuals ``e``, ``u = x - mean(x)``, ``Sxx = sum(u^2)`` and
    ``d = x0 - mean(x)``, the variance of the fit at ``x0`` is
    ``sum(e^2)/n^2 + 2 d sum(e^2 u)/(n Sxx) + d^2 sum(e^2 u^2)/Sxx^2``.
    Constant x or no rows gives no rows.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    fit = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xc).alias("mx"),
        F.min(xc).alias("lo"),
        F.max(xc).alias("hi"),
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.regr_sxx(yc, xc).alias("sxx"),
    )
    mx = fit.select("mx").scalar()
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    e = yc - (intercept + slope * xc)
    u = xc - mx
    sums = df.agg(
        F.sum(e * e).alias("see"),
        F.sum(e * e * u).alias("seeu"),
        F.sum(e * e * u * u).alias("seeuu"),
    )
    stats = fit.select(
        "*",
        sums.select("see").scalar().alias("see"),
        sums.select("seeu").scalar().alias("seeu"),
        sums.select("seeuu").scalar().alias("seeuu"),
    ).where((F.col("n") > 0) & (F.col("sxx") > 0))
    step = (F.col("hi") - F.col("lo")) / F.lit(grid - 1)
    points = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("i"))
    x0 = F.col("lo") + F.col("i") * step
    d = x0 - F.col("mx")
    var = (
        F.col("see") / (F.col("n") * F.col("n"))
        + F.lit(2.0) * d * F.col("seeu") / (F.col("n") * F.col("sxx"))
        + d * d * F.col("seeuu") / (F.col("sxx") * F.col("sxx"))
    )
    fitted = F.col("intercept") + F.col("slope") * x0
    half = F.lit(level_z) * F.sqrt(F.greatest(var, F.lit(0.0)))
    return points.select(
        F.col("i").cast("int").alias("position"),
        x0.alias("x"),
        fitted.alias("fit"),
        (fitted - half).alias("lower"),
        (fitted + half).alias("upper"),
    )


def _bin_edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    step = (hi - lo) / F.lit(bins)
    return F.when(i >= F.lit(bins), hi).otherwise(i.cast("double") * step + lo)


def histogram(df: DataFrame, col: str, bins: int = 15, count_name: str = "review_count") -> DataFrame:
    """Equal-width bins from min to max; the last bin also holds the maximum.

    Bin ``i`` (1..bins) holds ``lo <= x < hi``.  When min equals max the range
    is widened to ``min - 0.5 .. max + 0.5``.  Empty bins are kept; no rows
    gives no bins.  Counting runs over distinct values with their counts, and
    each value's bin is computed arithmetically, then corrected against the
    exact edges so values on an edge land where the definition puts them.
    """
    x = F.col(col).cast("double")
    values = df.where(x.isNotNull()).groupBy(x.alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
    rng = values.agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx")).select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    staged = values.select("_x", "_c", rng.select("_lo").scalar().alias("_lo"), rng.select("_hi").scalar().alias("_hi"))
    staged = staged.select(
        "*", F.least(F.floor((F.col("_x") - lo) * (F.lit(bins) / (hi - lo))), F.lit(bins - 1)).alias("_raw")
    )
    staged = staged.select(
        "*",
        F.when(F.col("_x") < _bin_edge(F.col("_raw"), lo, hi, bins), F.col("_raw") - 1).otherwise(F.col("_raw")).alias("_down"),
    )
    staged = staged.select(
        "*",
        F.when(
            (F.col("_x") >= _bin_edge(F.col("_down") + 1, lo, hi, bins)) & (F.col("_down") != F.lit(bins - 1)),
            F.col("_down") + 1,
        ).otherwise(F.col("_down")).alias("_idx"),
    )
    counted = staged.groupBy((F.col("_idx") + 1).cast("int").alias("bin")).agg(F.sum("_c").alias("_n"))
    frame = rng.where(lo.isNotNull()).select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    frame = frame.select(
        F.col("bin").cast("int").alias("bin"),
        _bin_edge(F.col("bin") - 1, lo, hi, bins).alias("lo"),
        _bin_edge(F.col("bin"), lo, hi, bins).alias("hi"),
    )
    return frame.join(counted, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_name)
    )


def kde_curve(df: DataFrame, col: str, grid: int = 200, bins: int = 15) -> DataFrame:
    """Gaussian kernel density on a grid from min to max, scaled to histogram counts.

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``.  The height is
    ``density * n * (max - min) / bins``.  Fewer than two distinct values
    give no rows.  The sum runs over distinct values weighted by their count,
    then over grid positions, so its cost follows the distinct values.
    """
    x = F.col(col).cast("double")
    subset = df.where(x.isNotNull())
    values = subset.groupBy(x.alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
    stats = subset.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(x).alias("sd"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
        F.count_distinct(x).alias("d"),
    )
    n = stats.select("n").scalar()
    sd = stats.select("sd").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    distinct = stats.select("d").scalar()
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    spread = values.where(distinct >= 2).select("_x", "_c", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("position"))
    g = lo + F.col("position") * (hi - lo) / F.lit(grid - 1)
    z = (g - F.col("_x")) / h
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    summed = spread.groupBy("position").agg(F.sum(F.col("_c") * phi).alias("_s"))
    gx = lo + F.col("position") * (hi - lo) / F.lit(grid - 1)
    return summed.select(
        F.col("position").cast("int").alias("position"),
        gx.alias("x"),
        (F.col("_s") / (n * h) * n * (hi - lo) / F.lit(bins)).alias("height"),
    )


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation) and whiskers per group.

    The lower whisker is the smallest value ``>= q1 - whis * IQR``, the upper
    the largest ``<= q3 + whis * IQR``.  Also returns the fences and the
    number of values outside the whiskers (which are exactly the values
    outside the fences).

    Rows are counted by value first, so one pass over them gives everything,
    and a group costs memory for its distinct values only.
    """
    values = (
        df.select(*by, F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
        .groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_n"))
    )
    quartiles = F.percentile("_x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n"))
    groups = values.groupBy(*by).agg(
        F.sum("_n").alias("n"), quartiles.alias("_q"), F.collect_list(F.struct("_x", "_n")).alias("_values")
    ).where(F.col("n") > 0)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    fenced = groups.select(
        *by, "n", q1.alias("q1"), F.col("_q")[1].alias("median"), q3.alias("q3"),
        (q1 - F.lit(whis) * (q3 - q1)).alias("lo_fence"), (q3 + F.lit(whis) * (q3 - q1)).alias("hi_fence"), "_values",
    )
    at_least, at_most = (lambda v: v["_x"] >= F.col("lo_fence")), (lambda v: v["_x"] <= F.col("hi_fence"))
    outside = F.filter("_values", lambda v: ~(at_least(v) & at_most(v)))
    return fenced.select(
        "*",
        F.array_min(F.filter("_values", at_least))["_x"].alias("lower_whisker"),
        F.array_max(F.filter("_values", at_most))["_x"].alias("upper_whisker"),
        F.aggregate(outside, F.lit(0).cast("bigint"), lambda total, v: total + v["_n"]).alias("outlier_count"),
    ).drop("_values")


def beyond_whiskers(df: DataFrame, stats: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies below the lower or above the upper whisker."""
    x = F.col(col).cast("double")
    if by:
        bounds = stats.select(*by, "lower_whisker", "upper_whisker")
        joined = _null_safe_join(df, bounds, list(by))
    else:
        joined = df.select(
            "*",
            stats.select("lower_whisker").scalar().alias("lower_whisker"),
            stats.select("upper_whisker").scalar().alias("upper_whisker"),
        )
    return joined.where((x < F.col("lower_whisker")) | (x > F.col("upper_whisker")))
