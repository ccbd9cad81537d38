"""Bootstrap confidence band of a least-squares trend, computed in Spark.

Resampling rows with replacement is replaced by the Poisson bootstrap:
each row gets an independent Poisson(1) weight per replicate, so rows
sharing the same (x, y) pair together get a Poisson(count) weight.  Rows
are therefore first reduced to distinct pairs with their counts; each
partition draws the weights of its pairs for all replicates with NumPy and
emits one row of weighted sums per replicate; a grouped sum gives every
replicate's fitted line.  Work follows the number of distinct pairs, not
rows, and no replicate's data is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("w", "wx", "wy", "wxx", "wxy")


def _replicate_sums(replicates: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((replicates, len(SUMS)))
        for batch in batches:
            for x, y, count, key in zip(batch["x"], batch["y"], batch["n"], batch["key"]):
                rng = np.random.default_rng([seed, int(key) & 0xFFFFFFFFFFFFFFFF])
                w = rng.poisson(float(count), size=replicates).astype("float64")
                totals[:, 0] += w
                totals[:, 1] += w * x
                totals[:, 2] += w * y
                totals[:, 3] += w * x * x
                totals[:, 4] += w * x * y
        out = pd.DataFrame(totals, columns=list(SUMS))
        out.insert(0, "replicate", np.arange(replicates, dtype="int64"))
        yield out

    return run


def bootstrap_trend_band(
    df: DataFrame,
    x: str,
    y: str,
    replicates: int = 1000,
    grid: int = 100,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Fitted line and percentile bootstrap band on a grid over x.

    Returns ``position, x, fit, lower, upper, replicates`` where ``fit`` is
    the least-squares line on all rows and the band holds the central
    ``level`` share of the replicate predictions at each grid point.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    pairs = df.where(xc.isNotNull() & yc.isNotNull()).groupBy(xc.alias("x"), yc.alias("y")).agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.select("x", "y", "n", F.xxhash64("x", "y").alias("key"))
    schema = "replicate long, " + ", ".join(f"{s} double" for s in SUMS)
    sums = pairs.mapInPandas(_replicate_sums(replicates, seed), schema).groupBy("replicate").agg(
        *[F.sum(s).alias(s) for s in SUMS]
    )
    sxx = F.col("wxx") - F.col("wx") * F.col("wx") / F.col("w")
    sxy = F.col("wxy") - F.col("wx") * F.col("wy") / F.col("w")
    lines = sums.where((F.col("w") > 0) & (sxx > 0)).select(
        "replicate",
        (sxy / sxx).alias("b"),
        (F.col("wy") / F.col("w") - sxy / sxx * F.col("wx") / F.col("w")).alias("a"),
    )
    full = df.agg(
        F.min(xc).alias("lo"),
        F.max(xc).alias("hi"),
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
    )
    lo, hi = full.select("lo").scalar(), full.select("hi").scalar()
    step = (hi - lo) / F.lit(grid - 1)
    predictions = lines.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("position")).select(
        "position", (F.col("a") + F.col("b") * (lo + F.col("position") * step)).alias("p")
    )
    tail = (1.0 - level) / 2.0
    band = predictions.groupBy("position").agg(
        F.percentile(F.col("p"), F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_q"),
        F.count(F.lit(1)).alias("replicates"),
    )
    x0 = lo + F.col("position") * step
    return band.where(hi > lo).select(
        F.col("position").cast("int").alias("position"),
        x0.alias("x"),
        (full.select("intercept").scalar() + full.select("slope").scalar() * x0).alias("fit"),
        F.col("_q")[0].alias("lower"),
        F.col("_q")[1].alias("upper"),
        "replicates",
    )
