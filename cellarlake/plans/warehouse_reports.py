"""Reports over the warehouse.

A review reaches its country only through its region: the fact table keeps
a region key, the region a province key and the province a country key.
Text parameters compare ignoring case and accents.  Rankings break ties by
the smaller name in code-point order, so results are deterministic.

Dimension tables are small next to the fact table; each report filters the
dimensions first and lets adaptive execution broadcast them, so the fact
rows stream through hash joins and a partial aggregation before the only
shuffle.  Per-winery maxima use a grouped aggregate joined back rather than
a window, because one winery may hold a large share of all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlake.functions.formatting import format_money
from cellarlake.functions.text import comparison_key
from cellarlake.operators.cleaning import filter_equals, filter_like, filter_not_null
from cellarlake.plans.warehouse import Warehouse, with_spellings
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.lines import staging_lines


def geography_names(wh: Warehouse) -> DataFrame:
    """region_id with the names of the region, its province and that province's country."""
    regions = wh.regions.select("region_id", F.col("name").alias("region"), "province_id")
    provinces = wh.provinces.select("province_id", F.col("name").alias("province"), "country_id")
    countries = wh.countries.select("country_id", F.col("name").alias("country"))
    return regions.join(provinces, "province_id").join(countries, "country_id").select(
        "region_id", "region", "province", "country", "country_id"
    )


def facts_in_country(wh: Warehouse, country: str) -> DataFrame:
    """Fact rows whose region belongs to the named country."""
    regions = filter_equals(geography_names(wh), "country", country, collated=True).select("region_id")
    return wh.reviews.join(regions, "region_id", "left_semi")


def top_countries(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k countries with the most fact rows, counted through each row's region."""
    per_region = wh.reviews.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_region.join(geography_names(wh), "region_id").groupBy("country").agg(
        F.sum("n").cast("bigint").alias("review_count")
    )
    return counts.orderBy(F.col("review_count").desc(), F.col("country").asc()).limit(k)


def _top_varieties(facts: DataFrame, wh: Warehouse, k: int) -> DataFrame:
    counts = facts.where(F.col("variety_id").isNotNull()).groupBy("variety_id").agg(F.count(F.lit(1)).alias("review_count"))
    named = counts.join(wh.varieties.select("variety_id", F.col("name").alias("variety")), "variety_id")
    return named.select("variety", "review_count").orderBy(F.col("review_count").desc(), F.col("variety").asc()).limit(k)


def top_varieties_in_region(wh: Warehouse, region: str = "Napa Valley", k: int = 5) -> DataFrame:
    """The k commonest varieties among fact rows of every region with that name."""
    regions = filter_equals(wh.regions, "name", region, collated=True).select("region_id")
    return _top_varieties(wh.reviews.join(regions, "region_id", "left_semi"), wh, k)


def top_varieties_in_country(wh: Warehouse, country: str = "ARGENTINA", k: int = 5) -> DataFrame:
    """The k most reviewed varieties in a country, reached through the region hierarchy."""
    return _top_varieties(facts_in_country(wh, country), wh, k)


def avg_price_by_points(wh: Warehouse, country: str = "US") -> DataFrame:
    """Exact average price per score of priced rows in a country, as money text.

    The mean is rounded half up to 6 decimals (the decimal average), then to
    2 for display.  NULL scores form their own row; lowest score first.
    """
    priced = filter_not_null(facts_in_country(wh, country), ["price"])
    return (
        priced.groupBy("points")
        .agg(F.avg("price").alias("_avg"))
        .select("points", format_money(F.col("_avg")).alias("avg_price"))
        .orderBy(F.col("points").asc_nulls_first())
    )


def priciest_tasters(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k taster names with the highest exact mean price of their priced rows.

    Handles of one name merge, and a name with two handles counts each of its
    reviews twice, as the fact table holds them twice.
    """
    priced = wh.reviews.where(F.col("price").isNotNull()).join(
        wh.tasters.select("taster_id", F.col("name").alias("taster")), "taster_id"
    )
    exact = F.sum("price").cast("decimal(28,2)") / F.count(F.lit(1)).cast("decimal(18,0)")
    stats = priced.groupBy("taster").agg(exact.alias("_avg"), F.count(F.lit(1)).alias("review_count"))
    top = stats.orderBy(F.col("_avg").desc(), F.col("taster").asc()).limit(k)
    return top.select("taster", format_money(F.col("_avg")).alias("avg_price"), "review_count")


def _malbec_candidates(wh: Warehouse, country: str, variety: str) -> DataFrame:
    varieties = filter_like(wh.varieties, "name", variety).select("variety_id", F.col("name").alias("variety"))
    wineries = wh.wineries.select("winery_id", F.col("name").alias("winery"))
    return facts_in_country(wh, country).join(varieties, "variety_id").join(wineries, "winery_id")


def wineries_by_variety_range(wh: Warehouse, country: str = "ARGENTINA", variety: str = "Malbec", k: int = 5) -> DataFrame:
    """Wineries of a country with the most distinct variety names containing the text."""
    rows = _malbec_candidates(wh, country, variety)
    counts = rows.groupBy("winery").agg(F.count_distinct("variety").alias("variety_count"))
    return counts.orderBy(F.col("variety_count").desc(), F.col("winery").asc()).limit(k)


def best_wine_per_winery(wh: Warehouse, country: str = "ARGENTINA", variety: str = "Malbec") -> DataFrame:
    """Each winery's top-scoring priced wines of the variety, ties and repeats kept.

    A wine without price or score never competes.  Ordered by winery, then
    points and price descending.
    """
    rows = filter_not_null(_malbec_candidates(wh, country, variety), ["points", "price"])
    best = rows.groupBy("winery").agg(F.max("points").alias("_best"))
    kept = rows.join(best, "winery").where(F.col("points") == F.col("_best"))
    return kept.orderBy(F.col("winery").asc(), F.col("points").desc(), F.col("price").desc()).select(
        "winery", "title", "points", format_money(F.col("price")).alias("price")
    )


def review_flat_view(wh: Warehouse) -> DataFrame:
    """Each fact row with the names of its region, province, country, variety, taster and winery."""
    geo = geography_names(wh).drop("country_id")
    varieties = wh.varieties.select("variety_id", F.col("name").alias("variety"))
    tasters = wh.tasters.select("taster_id", F.col("name").alias("taster"), F.col("twitter_handle").alias("taster_handle"))
    wineries = wh.wineries.select("winery_id", F.col("name").alias("winery"))
    return (
        wh.reviews.join(geo, "region_id", "left")
        .join(varieties, "variety_id", "left")
        .join(tasters, "taster_id", "left")
        .join(wineries, "winery_id", "left")
        .select(
            "review_id", "title", "points", "price", "designation", "region", "province", "country",
            "variety", "taster", "taster_handle", "winery",
        )
    )


def province_variety_counts(wh: Warehouse) -> DataFrame:
    """Fact rows per (country, province, variety), reached through the region."""
    per_key = (
        wh.reviews.where(F.col("region_id").isNotNull() & F.col("variety_id").isNotNull())
        .groupBy("region_id", "variety_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    varieties = wh.varieties.select("variety_id", F.col("name").alias("variety"))
    return (
        per_key.join(geography_names(wh), "region_id")
        .join(varieties, "variety_id")
        .groupBy("country", "province", "variety")
        .agg(F.sum("n").cast("bigint").alias("review_count"))
    )


def winery_scorecard(wh: Warehouse) -> DataFrame:
    """Per winery: fact rows, mean and best score, priced rows and exact mean price."""
    stats = wh.reviews.where(F.col("winery_id").isNotNull()).groupBy("winery_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("points").cast("double").alias("mean_points"),
        F.max("points").alias("max_points"),
        F.count("price").alias("priced_count"),
        F.avg("price").alias("avg_price"),
    )
    return stats.join(wh.wineries.select("winery_id", F.col("name").alias("winery")), "winery_id").select(
        "winery", "review_count", "mean_points", "max_points", "priced_count", "avg_price"
    )


def taster_fanout(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Taster names with several handles, and the fact rows their name join creates."""
    by_id = wh.reviews.where(F.col("taster_id").isNotNull()).groupBy("taster_id").agg(F.count(F.lit(1)).alias("_rows"))
    tasters = wh.tasters.select("taster_id", "name")
    group = comparison_key(F.col("name"))
    dims = tasters.join(by_id, "taster_id", "left").groupBy(group.alias("_g")).agg(
        F.min("name").alias("taster"),
        F.count(F.lit(1)).alias("handle_count"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    spellings = wh.lookups.taster.join(tasters, "taster_id").select("taster_s", comparison_key(F.col("name")).alias("_g")).distinct()
    staged = (
        with_spellings(staging_lines(lines, "taster_name"), "taster_s")
        .groupBy("taster_s")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(spellings, "taster_s")
        .groupBy("_g")
        .agg(F.sum("_n").cast("bigint").alias("staging_lines"))
    )
    multi = dims.where(F.col("handle_count") >= 2)
    return multi.join(staged, "_g", "left").select(
        "taster", "handle_count", F.coalesce(F.col("staging_lines"), F.lit(0)).alias("staging_lines"), "fact_rows"
    )


def regionless_reviews(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Per country, staging lines and those that resolve to no region key."""
    place = ["country_s", "province_s", "region_s"]
    staged = with_spellings(staging_lines(lines, "country", "province", "region_1"), *place)
    counted = staged.where(F.col("country_s") != "").groupBy(*place).agg(F.count(F.lit(1)).alias("_n"))
    per_spelling = counted.join(wh.lookups.geography, place, "left").groupBy("country_s").agg(
        F.sum("_n").alias("_lines"),
        F.sum(F.when(F.col("region_id").isNull(), F.col("_n")).otherwise(0)).alias("_regionless"),
    )
    countries = wh.lookups.country.join(wh.countries, "country_id").select("country_s", F.col("name").alias("country"))
    return per_spelling.join(countries, "country_s").groupBy("country").agg(
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_regionless").cast("bigint").alias("regionless_lines"),
    )


def approx_median_points_by_variety(wh: Warehouse, accuracy: int = 1000) -> DataFrame:
    """Per variety: exact row count and an approximate median score.

    The median is an actual score of the group whose rank is within
    ``n / accuracy`` of ``n / 2``.
    """
    scored = wh.reviews.where(F.col("variety_id").isNotNull() & F.col("points").isNotNull())
    stats = scored.groupBy("variety_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("points", 0.5, accuracy).alias("median_points"),
    )
    return stats.join(wh.varieties.select("variety_id", F.col("name").alias("variety")), "variety_id").select(
        "variety", "n", F.col("median_points").cast("int").alias("median_points")
    )


def warehouse_value_by_country(wh: Warehouse) -> DataFrame:
    """Per country reached through the region: scored rows priced above zero and their mean points per dollar."""
    rows = wh.reviews.where((F.col("price") > 0) & F.col("points").isNotNull())
    per_region = rows.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("points").cast("double") / F.col("price").cast("double")).alias("_ratio_sum"),
    )
    per_country = per_region.join(geography_names(wh), "region_id").groupBy("country").agg(
        F.sum("_n").cast("bigint").alias("review_count"), F.sum("_ratio_sum").alias("_s")
    )
    return per_country.select("country", "review_count", (F.col("_s") / F.col("review_count")).alias("mean_ratio"))


def origin_breadth(wh: Warehouse) -> DataFrame:
    """Fact rows and distinct wineries, varieties and tasters per region, province, country and overall.

    Distinct members add up as bitmaps over their ids: the fact rows are read once for the regions, and every
    higher level merges the bitmaps below it.  A taster's handles count as one.
    """
    handles = wh.tasters.select("taster_id", F.min("taster_id").over(Window.partitionBy("name")).alias("taster"))
    facts = wh.reviews.where("region_id IS NOT NULL").join(handles, "taster_id", "left")
    members = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in (
        ("review", "review_id"), ("winery", "winery_id"), ("variety", "variety_id"), ("taster", "taster"))])
    listed = facts.select("region_id", F.inline(members)).where("id IS NOT NULL")
    bits = F.when(F.col("kind") != "review", F.bitmap_bit_position("id"))
    bucket = F.when(F.col("kind") != "review", F.bitmap_bucket_number("id"))
    regions = listed.select("region_id", "kind", bucket.alias("bucket"), bits.alias("bit")).groupBy("region_id", "kind", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bitmap_construct_agg("bit").alias("bits"))
    placed = reliable_checkpoint(regions.join(geography_names(wh), "region_id"), "region_bitmaps")
    levels, found = ("country", "province", "region"), []
    for depth, level in enumerate(("all", *levels)):
        keys = levels[:depth]
        merged = placed.groupBy(*keys, "kind", "bucket").agg(F.sum("n").alias("n"), F.bitmap_or_agg("bits").alias("bits"))
        distinct = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.bitmap_count("bits"))), F.lit(0)).cast("bigint").alias(f"{k}_count")
                    for k in ("winery", "variety", "taster")]
        reviews = F.coalesce(F.sum(F.when(F.col("kind") == "review", F.col("n"))), F.lit(0)).cast("bigint").alias("review_count")
        names = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in levels]
        found.append(merged.groupBy(*keys).agg(reviews, *distinct).select(F.lit(level).alias("level"), *names, "review_count",
                                                                          "winery_count", "variety_count", "taster_count"))
    return reduce(DataFrame.unionByName, found)
