"""What the cleaned reviews say about vintages, tasting notes, tasters and prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlake.operators.cleaning import fill_text_nulls
from cellarlake.operators.graph import connected_components
from cellarlake.plans.exploration import PRICE_CAP, coerced_rows, deduplicated_rows, fill_missing
from cellarlake.schemas import CONTENT_FIELDS, MISSING_LABEL
from cellarlake.session import reliable_checkpoint

FOLDS = 5
#: Rows of its own that an effect needs to count by half.
SHRINKAGE = 20.0


def title_vintage(title: Column, winery: Column) -> Column:
    """The first free-standing year from 1900 to 2099 in the title, behind the winery's name if it begins with it."""
    name = F.trim(winery)
    begins = F.lower(F.substring(title, F.lit(1), F.char_length(name))) == F.lower(name)
    rest = F.when(begins, F.substring(title, F.char_length(name) + 1, F.char_length(title))).otherwise(title)
    return F.regexp_extract(rest, r"(?<![\p{L}\p{N}])((?:19|20)[0-9]{2})(?![\p{L}\p{N}])", 1).try_cast("int")


def vintage_profile(clean: DataFrame) -> DataFrame:
    """Number, mean and median score and median price of the reviews of each country and vintage."""
    return clean.groupBy("country", title_vintage(F.col("title"), F.col("winery")).alias("vintage")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("points").alias("mean_points"),
        F.percentile("points", F.lit(0.5)).alias("median_points"),
        F.percentile("price", F.lit(0.5)).alias("median_price"),
    )


def variety_note_terms(clean: DataFrame, k: int = 10) -> DataFrame:
    """Per variety the ``k`` words that its tasting notes hold most often beyond the share of all notes.

    A word counts once per review.  Shares are compared as whole numbers, so
    equal ones tie exactly and go to the smaller word.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    noted = clean.where(F.col("description") != MISSING_LABEL).select("variety", F.explode(words).alias("word"))
    counts = reliable_checkpoint(noted.groupBy("variety", "word").agg(F.count(F.lit(1)).alias("a")), "note_words")
    overall = counts.groupBy("word").agg(F.sum("a").alias("b"))
    sizes = reliable_checkpoint(clean.groupBy("variety").agg(F.count(F.lit(1)).alias("n")), "variety_sizes")
    total = sizes.agg(F.sum("n")).scalar()
    exact = lambda c: c.cast("decimal(19,0)")
    shares = counts.join(overall, "word").join(sizes, "variety").select(
        "variety", "word", "a", (F.col("a") / F.col("n") - F.col("b") / total).alias("excess"),
        (exact(F.col("a")) * exact(total) - exact(F.col("b")) * exact(F.col("n"))).alias("_lead"),
    )
    position = F.row_number().over(Window.partitionBy("variety").orderBy(F.desc("_lead"), "word"))
    return shares.where("_lead > 0").withColumn("position", position).where(F.col("position") <= k).select(
        "variety", "position", "word", F.col("a").alias("review_count"), "excess"
    )


def price_outliers_over_time(lines: DataFrame, files: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Per UTC month in which reviews were first exported, the shares of prices above the fence and above ``cap``.

    The fence is the upper one of all cleaned prices; ``month_fence`` is that
    of the month alone.  Reviews of files missing in ``files`` have a NULL month.
    """
    dated = lines.join(files.select("file_id", "exported_at"), "file_id", "left")
    first = coerced_rows(dated, "exported_at").groupBy(*CONTENT_FIELDS).agg(F.min("exported_at").alias("exported_at"))
    utc = F.to_utc_timestamp("exported_at", F.current_timezone())
    rows = reliable_checkpoint(first.select("price", F.trunc(F.to_date(utc), "month").alias("export_month")), "dated_prices")
    price = F.coalesce("price", rows.agg(F.percentile("price", F.lit(0.5))).scalar())
    filled = rows.select("export_month", price.alias("price"))
    quartile = lambda share: F.percentile("price", F.lit(share))
    upper_fence = quartile(0.75) + 1.5 * (quartile(0.75) - quartile(0.25))
    fence = filled.agg(upper_fence).scalar()
    share_above = lambda limit: F.avg((F.col("price") > limit).cast("double"))
    return filled.groupBy("export_month").agg(
        F.count(F.lit(1)).alias("review_count"),
        share_above(fence).alias("share_above_fence"),
        share_above(F.lit(cap)).alias("share_above_cap"),
        upper_fence.alias("month_fence"),
    )


def taster_effects(cells: pd.DataFrame) -> pd.DataFrame:
    """Adjusted score of each taster of one connected group, from rows ``taster, variety, n, total``.

    Variety effects are eliminated from the least-squares equations, and the
    taster effects that remain are found by conjugate gradients.
    """
    taster, names = pd.factorize(cells["taster"])
    variety, _ = pd.factorize(cells["variety"])
    n, total = cells["n"].to_numpy(float), cells["total"].to_numpy(float)
    of_taster, of_variety = np.bincount(taster, n), np.bincount(variety, n)
    mean = total.sum() / n.sum()
    total = total - n * mean
    without_variety = lambda x: np.bincount(taster, x - n * (np.bincount(variety, x) / of_variety)[variety])
    left = without_variety(total)
    effect, scale = np.zeros(len(names)), np.abs(np.bincount(taster, np.abs(total))).max()
    step, size = left / of_taster, left @ (left / of_taster)
    for _ in range(20 * len(names)):
        if np.abs(left).max() <= 1e-13 * scale:
            break
        image = without_variety(n * step[taster])
        length = size / (step @ image)
        effect, left = effect + length * step, left - length * image
        before, size = size, left @ (left / of_taster)
        step = left / of_taster + size / before * step
    effect -= of_taster @ effect / of_taster.sum()
    counts = of_taster.astype(np.int64)
    means = np.bincount(taster, cells["total"].to_numpy(float)) / of_taster
    return pd.DataFrame({"taster": names, "review_count": counts, "mean_points": means, "adjusted_points": mean + effect})


def taster_adjusted_scores(clean: DataFrame) -> DataFrame:
    """Each taster's mean score, and what it would be had all tasted the same varieties.

    Scores are modelled as taster effect plus variety effect.  Effects compare
    only among tasters who share varieties, directly or through others, so
    each such group is solved by itself from its scores' sums per taster and variety.
    """
    known = clean.where((F.col("taster_name") != MISSING_LABEL) & (F.col("variety") != MISSING_LABEL) & F.col("points").isNotNull())
    cells = reliable_checkpoint(
        known.groupBy(F.col("taster_name").alias("taster"), "variety")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("points").alias("total")),
        "taster_varieties",
    )
    node = F.concat(F.lit("t:"), "taster")
    groups = connected_components(cells.select(node.alias("src"), F.concat(F.lit("v:"), "variety").alias("dst")))
    schema = "taster string, review_count bigint, mean_points double, adjusted_points double"
    grouped = cells.withColumn("node", node).join(groups, "node").select("component", *cells.columns)
    return grouped.groupBy("component").applyInPandas(lambda group: taster_effects(group.drop(columns="component")), schema)


def expected_price(lines: DataFrame, folds: int = FOLDS, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Each priced review with the price that its score, variety, province and winery suggest.

    The logarithm of the price is a line in the score plus an effect of each
    of the others, fitted in turn and drawn to 0 where rows are few.  Reviews
    are dealt into ``folds`` by their description, and a review's estimate
    comes from the other folds alone; without any other review it is 1.
    """
    filled = fill_missing(deduplicated_rows(lines).withColumn("_read", F.col("price")))
    by_note = F.when(F.col("description") != MISSING_LABEL, F.xxhash64("description")).otherwise(F.xxhash64(*CONTENT_FIELDS))
    rows = reliable_checkpoint(
        filled.where("_read > 0").select(
            "title", "winery", "points", "price", "variety", F.concat_ws("/", "country", "province").alias("place"),
            F.pmod(by_note, F.lit(folds)).cast("int").alias("fold"), F.coalesce("points", F.lit(0.0)).alias("x"),
        ),
        "priced_reviews",
    )
    effects = ("variety", "place", "winery")
    cells = rows.groupBy("fold", "x", *effects).agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("price")).alias("y"))
    held = F.explode(F.array([F.lit(f) for f in range(folds)]))
    left = reliable_checkpoint(cells.select("*", held.alias("held")).where("held != fold"), "price_cells")
    centred = left.join(left.groupBy("held").agg((F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("middle"),
                                                 (F.sum("y") / F.sum("n")).alias("level")), "held")
    away = F.col("x") - F.col("middle")
    lines_fitted = reliable_checkpoint(
        centred.groupBy("held", "middle", "level").agg(
            F.coalesce(F.try_divide(F.sum(away * F.col("y")) - F.sum(away * F.col("n")) * F.col("level"),
                                    F.sum(away * away * F.col("n"))), F.lit(0.0)).alias("slope")),
        "price_lines",
    )
    on_line = F.col("level") + F.col("slope") * away
    left = left.join(lines_fitted, "held").withColumn("y", F.col("y") - F.col("n") * on_line).drop("middle", "level", "slope")
    estimate = rows.withColumnRenamed("fold", "held").join(lines_fitted, "held", "left").withColumn(
        "estimate", F.coalesce(on_line, F.lit(0.0)))
    for name in effects:
        effect = reliable_checkpoint(
            left.groupBy("held", name).agg((F.sum("y") / (F.sum("n") + shrinkage)).alias("effect")), f"price_by_{name}")
        left = left.join(effect, ["held", name]).withColumn("y", F.col("y") - F.col("n") * F.col("effect")).drop("effect")
        estimate = estimate.join(effect, ["held", name], "left").withColumn(
            "estimate", F.col("estimate") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    return estimate.select("title", "winery", "points", "price", F.exp("estimate").alias("expected_price"))


def best_buys(lines: DataFrame) -> DataFrame:
    """Reviews whose wine no other of its variety beats on score and price together.

    A wine can only be the cheapest of its score, and cheaper than all that score higher.  There are few scores,
    so this is settled on the lowest price per variety and score before any review is looked up.
    """
    read = deduplicated_rows(lines).where("points IS NOT NULL AND price > 0")
    offers = reliable_checkpoint(fill_text_nulls(read, MISSING_LABEL).select("variety", "title", "winery", "points", "price"), "offers")
    cheapest = offers.groupBy("variety", "points").agg(F.min("price").alias("price"))
    higher = Window.partitionBy("variety").orderBy(F.desc("points")).rowsBetween(Window.unboundedPreceding, -1)
    unbeaten = cheapest.withColumn("better", F.min("price").over(higher)).where("better IS NULL OR price < better").drop("better")
    return offers.join(unbeaten, ["variety", "points", "price"], "left_semi")


WINE = ("country", "province", "region_1", "winery", "designation", "variety")


def wine_vintage_trends(lines: DataFrame) -> DataFrame:
    """Each wine's vintages with the mean score and price of its next older one.

    Only numbers that were read count.  Reviews without a winery or without a
    vintage in the title are left out, and so is each wine's oldest vintage.
    """
    read = deduplicated_rows(lines).where("winery IS NOT NULL").withColumn("vintage", title_vintage(F.col("title"), F.col("winery")))
    vintages = fill_text_nulls(read.where("vintage IS NOT NULL").select(*WINE, "vintage", "points", "price"), MISSING_LABEL).groupBy(
        *WINE, "vintage").agg(F.count(F.lit(1)).alias("review_count"), F.avg("points").alias("mean_points"), F.avg("price").alias("mean_price"))
    older = Window.partitionBy(*WINE).orderBy("vintage")
    previous = {"previous_vintage": "vintage", "previous_points": "mean_points", "previous_price": "mean_price"}
    return vintages.select("*", *[F.lag(c).over(older).alias(name) for name, c in previous.items()]).where("previous_vintage IS NOT NULL")
