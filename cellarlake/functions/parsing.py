"""Parsing of the raw text fields.

Two readings of the same text exist and are kept apart on purpose:

* the warehouse reading accepts only plain unsigned digits (``guarded_int``,
  ``guarded_decimal``) and leaves anything else NULL;
* the exploration reading (``missing_to_null`` and ``coerce_numeric``) treats
  a list of missing-value tokens as missing and accepts any finite decimal
  number with sign, fraction and exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the exploration reader treats as a missing value, besides NULL.
# They are the default missing-value strings of the common dataframe CSV reader.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

_DIGITS = r"\A[0-9]+\z"
_PLAIN_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
_LENIENT_NUMBER = r"\A\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else; NULL stays NULL."""
    return _col(c).rlike(_DIGITS)


def guarded_int(c: Column | str) -> Column:
    """Warehouse reading of a score: an int for pure digits, otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))


def guarded_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Warehouse reading of a price: digits with an optional fraction, rounded half up.

    Signs, exponents, padding, thousands separators and values beyond the
    precision all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def missing_to_null(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """NULL for NULL or any missing-value token; the text unchanged otherwise."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def coerce_numeric(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Exploration reading of a number as a double.

    Surrounding white space is ignored; a decimal number with optional sign,
    fraction and exponent is accepted; missing tokens, junk and non-finite
    results are NULL.
    """
    text = missing_to_null(c, tokens)
    value = F.regexp_extract(text, _LENIENT_NUMBER, 1).try_cast("double")
    return F.when(text.rlike(_LENIENT_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)
