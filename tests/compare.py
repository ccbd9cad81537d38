"""Row-set comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime
import decimal
import math


def normalise(value, places: int = 6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records, columns=None) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_result) -> None:
    """Equal multisets of rows (order ignored), floats to six places."""
    s_cols = spark_df.columns
    d_cols = [c[0] for c in duck_result.description]
    d_rows = rows_of(duck_result.fetchall())
    s_rows = [tuple(r) for r in spark_df.collect()]
    if s_cols != d_cols:
        idx = [s_cols.index(c) for c in d_cols]
        s_rows = [tuple(r[i] for i in idx) for r in s_rows]
    s_rows = rows_of(s_rows)
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} rows from Spark, {len(d_rows)} expected"
    assert s_rows == d_rows
