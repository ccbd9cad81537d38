"""Text keys for comparing names the way the warehouse does.

Names compare after trimming spaces, ignoring case and accents.  The
comparison uses Spark's ICU collation ``UNICODE_CI_AI`` at the point of
comparison only; stored values stay plain strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip spaces (not tabs) from both ends; NULL reads as ''."""
    return F.trim(F.coalesce(_col(c), F.lit("")))


def upper_key(c: Column | str) -> Column:
    """Upper-cased, trimmed text: the country key."""
    return F.trim(F.upper(F.coalesce(_col(c), F.lit(""))))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming spaces."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def comparison_key(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(_col(c), COLLATION)
