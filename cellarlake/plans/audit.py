"""Integrity audit of the warehouse tables.

The warehouse files carry no enforced constraints, so the audit counts the
rows that would break each declared rule: primary keys, unique and not-null
names, foreign keys (NULL passes) and the 255-character text limit.  Each
table is read once: all of its rules are conditional counts of one
aggregate, and foreign keys are left-anti joins against the parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlake.functions.text import comparison_key

MAX_TEXT = 255

PRIMARY_KEYS = {
    "countries": "country_id",
    "provinces": "province_id",
    "regions": "region_id",
    "varieties": "variety_id",
    "tasters": "taster_id",
    "wineries": "winery_id",
    "reviews": "review_id",
}
UNIQUE_NAMES = ("countries", "varieties")
FOREIGN_KEYS = (
    ("provinces", "country_id", "countries"),
    ("regions", "province_id", "provinces"),
    ("reviews", "region_id", "regions"),
    ("reviews", "variety_id", "varieties"),
    ("reviews", "taster_id", "tasters"),
    ("reviews", "winery_id", "wineries"),
)
LENGTH_LIMITED = (
    ("countries", "name"),
    ("provinces", "name"),
    ("regions", "name"),
    ("varieties", "name"),
    ("tasters", "name"),
    ("wineries", "name"),
    ("tasters", "twitter_handle"),
    ("reviews", "title"),
    ("reviews", "designation"),
)


def _rule_row(table: str, column: str, rule: str, value) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        value.cast("bigint").alias("violations"),
    )


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column, rule) with the number of violating rows."""
    results = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table]
        checks = [
            _rule_row(
                table, key, "primary_key",
                F.count_if(F.col(key).isNull()) + F.count(F.col(key)) - F.count_distinct(F.col(key)),
            )
        ]
        if table in UNIQUE_NAMES:
            checks.append(_rule_row(table, "name", "not_null", F.count_if(F.col("name").isNull())))
            checks.append(
                _rule_row(table, "name", "unique", F.count(F.col("name")) - F.count_distinct(comparison_key(F.col("name"))))
            )
        for t, column in LENGTH_LIMITED:
            if t == table:
                checks.append(_rule_row(table, column, "max_length", F.count_if(F.length(F.col(column)) > MAX_TEXT)))
        results.append(df.agg(F.array(*checks).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*"))
    for child, column, parent in FOREIGN_KEYS:
        parent_keys = tables[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column)).distinct()
        orphans = tables[child].where(F.col(column).isNotNull()).select(column).join(parent_keys, column, "left_anti")
        results.append(orphans.agg(_rule_row(child, column, "foreign_key", F.count(F.lit(1))).alias("_r")).select("_r.*"))
    out = results[0]
    for df in results[1:]:
        out = out.unionByName(df)
    return out
