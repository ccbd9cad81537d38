"""Chart data of the exploration analysis, as DataFrames.

Inputs are the cleaned frame; "capped" means rows with price at most 73,
dropped rather than clipped.  Group values are exact text, so the label of
missing values is a category of its own.  Top groups are chosen on the
frame the analysis ranks on before any row filter is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.formatting import format_label, jitter_offset, value_ratio
from cellarlake.operators.relational import keep_top_groups
from cellarlake.operators.selection import spread_box_stats
from cellarlake.operators.stats import (
    beyond_whiskers,
    box_stats,
    histogram,
    iqr_fence,
    kde_curve,
    linear_trend,
    scatter_density,
    trend_band,
)
from cellarlake.operators.bootstrap import bootstrap_trend_band
from cellarlake.operators.cleaning import cap_outliers, filter_contains, filter_equals, filter_positive
from cellarlake.plans.exploration import PRICE_CAP
from cellarlake.schemas import MISSING_LABEL
from cellarlake.session import reliable_checkpoint

BOX_COLUMNS = ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def country_variety_subset(clean: DataFrame, country: str = "Argentina", variety: str = "malbec") -> DataFrame:
    """Rows whose country is exactly ``country`` and whose variety contains ``variety``.

    The country test is exact (case-sensitive, untrimmed); the variety test
    ignores case but not accents.
    """
    return filter_contains(filter_equals(clean, "country", country), "variety", variety)


def price_points_scatter(clean: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Each distinct (points, price) of capped rows with its count."""
    return scatter_density(cap_outliers(clean, "price", cap), "points", "price", "n")


def price_points_fit(clean: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Least-squares price-on-points line and Pearson's r over capped rows."""
    return linear_trend(cap_outliers(clean, "price", cap), "points", "price")


def price_points_band(clean: DataFrame, cap: float = PRICE_CAP, grid: int = 100) -> DataFrame:
    """Fitted trend and robust 95% band on a grid over the capped score range."""
    return trend_band(cap_outliers(clean, "price", cap), "points", "price", grid=grid)


def price_points_fit_by_country(clean: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """The capped price-on-points line and r for every country value."""
    return linear_trend(cap_outliers(clean, "price", cap), "points", "price", by=["country"])


def score_histogram(clean: DataFrame, bins: int = 15) -> DataFrame:
    """Histogram of Argentine Malbec scores, uncapped."""
    return histogram(country_variety_subset(clean), "points", bins)


def score_kde(clean: DataFrame, grid: int = 200, bins: int = 15) -> DataFrame:
    """Density curve of Argentine Malbec scores scaled to the histogram's counts."""
    return kde_curve(country_variety_subset(clean), "points", grid, bins)


def score_summary(clean: DataFrame) -> DataFrame:
    """Count and exact median score of Argentine Malbec reviews, with the median label."""
    subset = country_variety_subset(clean)
    stats = subset.agg(
        F.count(F.lit(1)).alias("review_count"),
        F.percentile(F.col("points"), F.lit(0.5)).alias("median_points"),
    )
    return stats.select("review_count", "median_points", F.concat(F.lit("Mediana: "), format_label(F.col("median_points"), 1)).alias("label"))


def _capped_subset(clean: DataFrame, cap: float) -> DataFrame:
    return country_variety_subset(cap_outliers(clean, "price", cap))


def price_box(clean: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Box statistics of capped Argentine Malbec prices; no row for an empty subset."""
    return box_stats(_capped_subset(clean, cap), "price").select(*BOX_COLUMNS)


def price_box_outliers(clean: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Capped Argentine Malbec rows beyond the whiskers."""
    subset = _capped_subset(clean, cap)
    return beyond_whiskers(subset, box_stats(subset, "price"), "price").select("title", "winery", "price")


def price_strip(clean: DataFrame, cap: float = PRICE_CAP, width: float = 0.1) -> DataFrame:
    """Every capped Argentine Malbec price with a jitter derived from its description."""
    subset = _capped_subset(clean, cap)
    return subset.select("description", "price", jitter_offset(F.col("description"), width).alias("offset"))


def value_by_country(clean: DataFrame, k: int = 10) -> DataFrame:
    """Mean points per dollar for the k most reviewed countries, best first.

    Countries are ranked on all rows before the ``price > 0`` filter, and the
    metric is a mean of ratios, not a ratio of means.
    """
    rows, _ = keep_top_groups(clean, "country", k)
    priced = filter_positive(rows, "price")
    means = priced.groupBy("country").agg(F.avg(value_ratio(F.col("points"), F.col("price"))).alias("mean_ratio"))
    return means.select("country", "mean_ratio", format_label(F.col("mean_ratio"), 2).alias("label")).orderBy(
        F.col("mean_ratio").desc(), F.col("country").asc()
    )


def variety_value_ranking(clean: DataFrame) -> DataFrame:
    """Per variety: priced rows and their mean points per dollar."""
    priced = filter_positive(clean, "price")
    return priced.groupBy("variety").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(value_ratio(F.col("points"), F.col("price"))).alias("mean_ratio"),
    )


def _busiest_tasters(clean: DataFrame, k: int, cap: float) -> tuple[DataFrame, DataFrame]:
    capped = cap_outliers(clean, "price", cap)
    rows, ranking = keep_top_groups(capped, "taster_name", k, ranked_on=clean, exclude=MISSING_LABEL)
    return rows, ranking


def taster_price_box(clean: DataFrame, k: int = 5, cap: float = PRICE_CAP) -> DataFrame:
    """Capped price box statistics of the k busiest named tasters, in volume order.

    Volume is counted on all rows (uncapped).  A ranked taster without capped
    rows keeps its place with n = 0 and NULL statistics.
    """
    rows, ranking = _busiest_tasters(clean, k, cap)
    stats = box_stats(rows, "price", by=["taster_name"])
    joined = ranking.join(stats, "taster_name", "left")
    return joined.select(
        "position",
        F.col("taster_name").alias("taster"),
        "review_count",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        *BOX_COLUMNS[1:],
    ).orderBy("position")


def taster_price_outliers(clean: DataFrame, k: int = 5, cap: float = PRICE_CAP) -> DataFrame:
    """Capped rows of the k busiest tasters whose price lies beyond that taster's whiskers."""
    rows, _ = _busiest_tasters(clean, k, cap)
    stats = reliable_checkpoint(box_stats(rows, "price", by=["taster_name"]), "taster_boxes")
    return beyond_whiskers(rows, stats, "price", by=["taster_name"]).select(
        F.col("taster_name").alias("taster"), "title", "price"
    )


def taster_score_profile(clean: DataFrame) -> DataFrame:
    """Per taster value: volume, mean and exact median score, exact median price."""
    return clean.groupBy(F.col("taster_name").alias("taster")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("points").alias("mean_points"),
        F.percentile(F.col("points"), F.lit(0.5)).alias("median_points"),
        F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
    )


def points_distribution_by_country(clean: DataFrame) -> DataFrame:
    """Rows per (country, points)."""
    return clean.groupBy("country", "points").agg(F.count(F.lit(1)).alias("review_count"))


def price_cap_share_by_country(clean: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Per country: rows, rows above the cap and their share."""
    stats = clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("price") > F.lit(cap)).alias("above_cap"),
    )
    return stats.select("country", "n", "above_cap", (F.col("above_cap") / F.col("n")).alias("share"))


def price_iqr_fence(clean: DataFrame, k: float = 1.5, cap: float = PRICE_CAP) -> DataFrame:
    """Interquartile fence of price and the shares of rows above it and above the cap."""
    return iqr_fence(clean, "price", k, cap)


def capped_price_histogram(clean: DataFrame, cap: float = PRICE_CAP, bins: int = 15) -> DataFrame:
    """Histogram of capped prices over the whole cleaned frame."""
    return histogram(cap_outliers(clean, "price", cap), "price", bins)


def country_price_box(clean: DataFrame) -> DataFrame:
    """Uncapped price box statistics and outlier counts per country value."""
    stats = box_stats(clean, "price", by=["country"])
    return stats.select("country", *BOX_COLUMNS, "outlier_count")


def country_price_outliers(clean: DataFrame) -> DataFrame:
    """Rows priced above their own country's upper whisker.

    The boxes are written out, so the join knows their size and broadcasts them if they are small.
    """
    stats = reliable_checkpoint(box_stats(clean, "price", by=["country"]), "country_boxes")
    high = clean.join(stats.select("country", "upper_whisker"), "country").where(F.col("price") > F.col("upper_whisker"))
    return high.select("country", "title", "winery", "price", "upper_whisker")


def approx_price_quartiles_by_country(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per country: exact row count and approximate price quartiles.

    Each quartile is an actual price of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    stats = clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return stats.select(
        "country",
        "n",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def trend_band_bootstrap(clean: DataFrame, cap: float = PRICE_CAP, replicates: int = 1000, seed: int = 0) -> DataFrame:
    """Price-on-points trend of capped rows with a resampling band of ``replicates`` rounds."""
    return bootstrap_trend_band(cap_outliers(clean, "price", cap), "points", "price", replicates=replicates, seed=seed)


def chart_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The five charts' data sets, one entry per table, named ``<chart>/<table>``."""
    return {
        "price_vs_points/scatter": price_points_scatter(clean),
        "price_vs_points/fit": price_points_fit(clean),
        "price_vs_points/band": price_points_band(clean),
        "score_distribution/histogram": score_histogram(clean),
        "score_distribution/kde": score_kde(clean),
        "score_distribution/summary": score_summary(clean),
        "price_distribution/box": price_box(clean),
        "price_distribution/outliers": price_box_outliers(clean),
        "price_distribution/strip": price_strip(clean),
        "value_by_country/means": value_by_country(clean),
        "taster_price_ranges/box": taster_price_box(clean),
        "taster_price_ranges/outliers": taster_price_outliers(clean),
    }


def value_box_by_country(clean: DataFrame) -> DataFrame:
    """Box statistics of points per dollar per country; nearly every review has a ratio of its own."""
    ratios = clean.where("price > 0").select("country", (F.col("points") / F.col("price")).alias("value"))
    return spread_box_stats(ratios, "value", by=["country"]).select("country", *BOX_COLUMNS, "outlier_count")
