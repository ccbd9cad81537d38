"""Column expressions: parsing, text keys, formatting and byte checks."""

from cellarlake.functions.encoding import cp1252_from_latin1, count_chars_in_range
from cellarlake.functions.parsing import (
    MISSING_TOKENS,
    coerce_numeric,
    guarded_decimal,
    guarded_int,
    is_digits,
    missing_to_null,
)
from cellarlake.functions.text import comparison_key, is_blank, trim_text, upper_key

__all__ = [
    "MISSING_TOKENS",
    "coerce_numeric",
    "comparison_key",
    "count_chars_in_range",
    "cp1252_from_latin1",
    "guarded_decimal",
    "guarded_int",
    "is_blank",
    "is_digits",
    "missing_to_null",
    "trim_text",
    "upper_key",
]
