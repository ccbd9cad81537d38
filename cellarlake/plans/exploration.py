"""The exploration cleaning and its stage-by-stage profile.

Order matters and follows the analysis it reproduces: drop the id, coerce
price and points to numbers, remove duplicate rows (so ``20`` and ``20.0``
collapse), label missing text, then fill missing numbers with the exact
median of the de-duplicated rows.  The de-duplication is the one wide
shuffle; the medians are scalar subqueries over its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.parsing import MISSING_TOKENS, coerce_numeric, missing_to_null
from cellarlake.operators.cleaning import cap_outliers, drop_duplicate_rows, fill_text_nulls, impute_median
from cellarlake.schemas import CONTENT_FIELDS, LINE_KEY, MISSING_LABEL, SOURCE_FIELDS
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.lines import unique_lines

NUMERIC_FIELDS = ("points", "price")
PRICE_CAP = 73.0


def coerced_rows(lines: DataFrame, *others: str) -> DataFrame:
    """The 13 content fields with missing tokens as NULL and numbers coerced to double, and ``others`` as they are."""
    cols = []
    for c in CONTENT_FIELDS:
        if c in NUMERIC_FIELDS:
            cols.append(coerce_numeric(F.col(c)).alias(c))
        else:
            cols.append(missing_to_null(F.col(c)).alias(c))
    return lines.select(*cols, *others)


def deduplicated_rows(lines: DataFrame) -> DataFrame:
    """Coerced rows with exact repeats removed (missing equals missing).

    A line logged twice is identical in every field, so this also keeps each
    ``(file_id, line_no)`` once without a separate shuffle.
    """
    return drop_duplicate_rows(coerced_rows(lines))


def fill_missing(rows: DataFrame, label: str = MISSING_LABEL) -> DataFrame:
    """Label missing text and fill missing numbers with the exact column medians."""
    return impute_median(fill_text_nulls(rows, label), NUMERIC_FIELDS)


def clean_reviews(lines: DataFrame, label: str = MISSING_LABEL) -> DataFrame:
    """The cleaned review frame: 13 columns, nothing missing unless a number column is empty."""
    return fill_missing(deduplicated_rows(lines), label)


def imputation_medians(lines: DataFrame) -> DataFrame:
    """The medians used for filling, with the number of values each was taken from."""
    rows = deduplicated_rows(lines)
    return rows.agg(
        F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
        F.count("price").alias("price_values"),
        F.percentile(F.col("points"), F.lit(0.5)).alias("median_points"),
        F.count("points").alias("points_values"),
    )


def duplicate_count(lines: DataFrame) -> DataFrame:
    """Lines, repeated rows and distinct rows once the id is dropped and numbers coerced."""
    before = unique_lines(lines.select(*LINE_KEY)).agg(F.count(F.lit(1)).alias("rows_before"))
    after = drop_duplicate_rows(coerced_rows(lines)).agg(F.count(F.lit(1)).alias("rows_after")).scalar()
    return before.select("rows_before", (F.col("rows_before") - after).alias("duplicates"), after.alias("rows_after"))


def _null_cells(columns) -> Column:
    total = F.lit(0)
    for c in columns:
        total = total + F.when(c.isNull(), 1).otherwise(0)
    return total


def cleaning_stage_shapes(lines: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Rows, columns and missing cells after each cleaning stage.

    Stages: read (14 source columns, missing in the reader's sense),
    drop_id (13 columns, numbers coerced), deduplicated, filled and capped.
    One aggregate over the lines (each logged line once) gives the first two
    stages; the de-duplicated rows are materialised once and give the rest,
    since after filling a cell can only be missing where a whole numeric
    column was empty.
    """
    once = unique_lines(lines, *SOURCE_FIELDS)
    raw_missing = _null_cells([F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)) for c in SOURCE_FIELDS])
    coerced_missing = _null_cells(
        [coerce_numeric(F.col(c)) if c in NUMERIC_FIELDS else missing_to_null(F.col(c)) for c in CONTENT_FIELDS]
    )
    first = once.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(raw_missing).alias("raw_missing"),
        F.sum(coerced_missing).alias("coerced_missing"),
    )
    dedup = reliable_checkpoint(drop_duplicate_rows(coerced_rows(lines)), "deduplicated_rows")
    stats = dedup.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_null_cells([F.col(c) for c in CONTENT_FIELDS])).alias("missing"),
        F.count("price").alias("price_values"),
        F.count("points").alias("points_values"),
        F.percentile(F.col("price"), F.lit(0.5)).alias("median_price"),
    )
    d_n = stats.select("n").scalar()
    price_empty = stats.select(F.col("price_values") == 0).scalar()
    points_empty = stats.select(F.col("points_values") == 0).scalar()
    filled_price = F.coalesce(F.col("price"), stats.select("median_price").scalar())
    capped = dedup.agg(F.count_if(filled_price <= F.lit(cap)).alias("n"))
    c_n = capped.select("n").scalar()

    def empty_cells(rows):
        return F.when(price_empty, rows).otherwise(0) + F.when(points_empty, rows).otherwise(0)

    def stage(name, rows, columns, missing):
        return F.struct(
            F.lit(name).alias("stage"),
            rows.cast("bigint").alias("row_count"),
            F.lit(columns).alias("column_count"),
            F.coalesce(missing, F.lit(0)).cast("bigint").alias("missing_cells"),
        )

    capped_missing = F.when(points_empty, c_n).otherwise(0)
    rows = first.select(
        F.explode(
            F.array(
                stage("read", F.col("n"), len(SOURCE_FIELDS), F.col("raw_missing")),
                stage("drop_id", F.col("n"), len(CONTENT_FIELDS), F.col("coerced_missing")),
                stage("deduplicated", d_n, len(CONTENT_FIELDS), stats.select("missing").scalar()),
                stage("filled", d_n, len(CONTENT_FIELDS), empty_cells(d_n)),
                stage("capped", c_n, len(CONTENT_FIELDS), capped_missing),
            )
        ).alias("_s")
    )
    return rows.select("_s.*")
