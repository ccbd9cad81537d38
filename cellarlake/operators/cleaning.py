"""Row filters and cleaning steps used by both pipelines."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.parsing import is_digits
from cellarlake.functions.text import comparison_key


def delete_invalid_ids(df: DataFrame, col: str = "id") -> DataFrame:
    """Keep rows whose id is one or more ASCII digits, without trimming."""
    return df.where(F.coalesce(is_digits(F.col(col)), F.lit(False)))


def filter_non_blank(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is not NULL and not empty after trimming spaces."""
    return df.where(F.coalesce(F.trim(F.col(col)) != "", F.lit(False)))


def project_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select, compute and rename columns: ``{output name: expression}``."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in mapping.items()])


def drop_if_present(df: DataFrame, col: str = "id") -> DataFrame:
    """Drop a column if it exists (names match without regard to case)."""
    return df.drop(*[c for c in df.columns if c.lower() == col.lower()])


def filter_equals(df: DataFrame, col: str, value: str, collated: bool = False) -> DataFrame:
    """Equality with a literal, exact or ignoring case and accents."""
    if collated:
        return df.where(comparison_key(F.col(col)) == comparison_key(F.lit(value)))
    return df.where(F.col(col) == F.lit(value))


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column has a value."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_like(df: DataFrame, col: str, text: str) -> DataFrame:
    """Keep rows whose value contains ``text`` ignoring case and accents."""
    return df.where(F.contains(comparison_key(F.col(col)), F.lit(text)))


def filter_contains(df: DataFrame, col: str, pattern: str, literal: bool = True) -> DataFrame:
    """Keep rows whose value matches ``pattern`` anywhere, ignoring case but not accents."""
    expr = re.escape(pattern) if literal else pattern
    return df.where(F.col(col).rlike("(?iu)" + expr))


def cap_outliers(df: DataFrame, col: str = "price", upper: float = 73.0) -> DataFrame:
    """Keep rows whose value is at most ``upper``; rows above are dropped, not clipped."""
    return df.where(F.col(col) <= F.lit(upper))


def filter_positive(df: DataFrame, col: str = "price") -> DataFrame:
    """Keep rows whose value is above zero, ahead of a division."""
    return df.where(F.col(col) > 0)


def exclude_label(df: DataFrame, col: str, label: str) -> DataFrame:
    """Remove rows carrying ``label`` (NULL rows stay)."""
    return df.where(~F.col(col).eqNullSafe(F.lit(label)))


def fill_text_nulls(df: DataFrame, label: str) -> DataFrame:
    """Fill the NULLs of every string column with ``label``."""
    return df.fillna(label, subset=[f.name for f in df.schema.fields if f.dataType.typeName() == "string"])


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs of each column with its exact median (mean of the two middle values).

    The medians are scalar subqueries evaluated once; a column with no values
    stays NULL.
    """
    medians = df.agg(*[F.percentile(F.col(c), F.lit(0.5)).alias(c) for c in cols])
    filled = {c: F.coalesce(F.col(c), medians.select(c).scalar()) for c in cols}
    return df.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows; NULL equals NULL."""
    return df.distinct()
