"""Column expressions on hand-picked values, including the junk the feeds carry."""

from __future__ import annotations

import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from cellarlake.functions.encoding import cp1252_text, count_chars_in_range
from cellarlake.functions.parsing import coerce_numeric, guarded_decimal, guarded_int, missing_to_null


def _eval(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_coerce_numeric(spark):
    values = [" 24 ", "1e1", "$20", "12d", "inf", "1e999", "NaN", "-15", "20.0", ".5", "5.", "12,50", "\\N", "NA", None, "0x1p3"]
    expected = [24.0, 10.0, None, None, None, None, None, -15.0, 20.0, 0.5, 5.0, None, None, None, None, None]
    assert _eval(spark, values, coerce_numeric) == expected


def test_guarded_numbers(spark):
    prices = ["10.005", ".5", "5.", "-5", "1e1", "99999999.99", "100000000", " 24", "1,200", "20"]
    got = _eval(spark, prices, guarded_decimal)
    assert got == [decimal.Decimal("10.01"), None, None, None, None, decimal.Decimal("99999999.99"), None, None, None,
                   decimal.Decimal("20.00")]
    assert _eval(spark, ["88.0", " 91", "100", "9O", "100+", "99999999999"], guarded_int) == [None, None, 100, None, None, None]


def test_missing_tokens(spark):
    values = ["", "NA", "N/A", "n/a", "None", "<NA>", "#N/A N/A", "-1.#QNAN", "\\N", "Na", "x"]
    assert _eval(spark, values, missing_to_null) == [None] * 8 + ["\\N", "Na", "x"]


def test_windows_1252_and_byte_counts(spark):
    df = spark.createDataFrame([(bytes([0xF1, 0x92, 0x80, 0x81, 0x41]),)], "raw binary")
    text = df.select(cp1252_text(F.col("raw"))).first()[0]
    assert text == "ñ’€\x81A"
    counts = df.select(
        count_chars_in_range(F.decode("raw", "ISO-8859-1"), 0x80, 0xFF), count_chars_in_range(F.decode("raw", "ISO-8859-1"), 0x80, 0x9F)
    ).first()
    assert tuple(counts) == (4, 3)
