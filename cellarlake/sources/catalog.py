"""Catalog and file sinks: databases, typed tables, appends and report folders."""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlake.operators.relational import insert_ignore
from cellarlake.schemas import WAREHOUSE_SCHEMAS
from cellarlake.session import reliable_checkpoint

_NAME = re.compile(r"\A[A-Za-z_][A-Za-z0-9_]*\Z")
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_REPORT = re.compile(r"\A[A-Za-z_][A-Za-z0-9_]*(/[A-Za-z_][A-Za-z0-9_]*)*\Z")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def reset_database(spark: SparkSession, database: str, replace: bool = True) -> None:
    """Create ``database``; with ``replace``, drop it and everything in it first.

    A new database gets a fresh folder under the warehouse directory, so
    files left by an earlier session never collide with the new tables.
    """
    database = _checked(database)
    if replace:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    if not spark.catalog.databaseExists(database):
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{root}/{database}-{uuid.uuid4().hex}.db"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")


def create_tables(spark: SparkSession, database: str, schemas: Mapping[str, T.StructType] = WAREHOUSE_SCHEMAS) -> None:
    """Create empty Parquet tables with the typed warehouse schemas."""
    for name, schema in schemas.items():
        table = f"{_checked(database)}.{_checked(name)}"
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, schema=schema, source="parquet")


def insert_select(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, matching columns by name and casting to the table's types."""
    spark = df.sparkSession
    target = spark.table(table).schema
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target])
    aligned.write.insertInto(table)


def insert_ignore_into(df: DataFrame, table: str, unique: Sequence[str] | None) -> DataFrame:
    """Append the rows of ``df`` whose unique key is not in ``table``; returns what was added."""
    existing = df.sparkSession.table(table)
    fresh = insert_ignore(existing, df, unique)
    insert_select(fresh, table)
    return fresh


def save_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str) -> DataFrame:
    """Save each result as ``database.<name>``; a failure does not stop the others."""
    def save(item):
        name, df = item
        table = f"{_checked(database)}.{_checked(name)}"
        try:
            df.write.mode("overwrite").saveAsTable(table)
            return (name, table, "written", None)
        except Exception as exc:  # one table's failure is recorded, not raised
            return (name, table, "failed", f"{type(exc).__name__}: {exc}"[:500])

    with ThreadPoolExecutor(max_workers=4) as pool:
        statuses = list(pool.map(save, tables.items()))
    return spark.createDataFrame(statuses, "report string, path string, status string, error string")


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as ``table`` (replacing it) and return the written table."""
    database, name = table.split(".")
    spark = df.sparkSession
    reset_database(spark, database, replace=False)
    df.write.mode("overwrite").saveAsTable(f"{_checked(database)}.{_checked(name)}")
    return spark.table(table)


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Replace those partitions of ``table`` that ``rows`` has rows for, and no others."""
    conf = rows.sparkSession.conf
    mode = conf.get(_OVERWRITE_MODE)
    conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(_OVERWRITE_MODE, mode)


def merge_latest_into(
    incoming: DataFrame, table: str, latest: Callable[[DataFrame], DataFrame], key: str = "id", slices: int = 32
) -> DataFrame:
    """Merge ``incoming`` rows into a keyed table, keeping the latest version per key.

    ``latest`` reduces a frame to one row per ``key``.  The table is partitioned
    by a hash of the key into ``slices``, which count when it is created; only
    slices that ``incoming`` has keys for are read and replaced.  Their union with
    the new rows is reduced and materialised first, so nothing is read while
    it is being overwritten.  The reduction is associative and idempotent,
    so merging the same rows again or in other batches leaves the table unchanged.
    """
    spark = incoming.sparkSession
    database, _ = table.split(".")
    reset_database(spark, database, replace=False)
    exists = spark.catalog.tableExists(table)
    if exists:
        slices = int(spark.table(table).select(F.max("slices")).first()[0] or slices)
    sliced = lambda df: df.withColumns({"slices": F.lit(slices), "slice": F.pmod(F.hash(key), F.lit(slices))})
    if exists:
        incoming = reliable_checkpoint(incoming, "merge_input")
        touched = [r[0] for r in sliced(incoming).select("slice").distinct().collect()]
        current = spark.table(table).where(F.col("slice").isin(touched)).drop("slices", "slice")
        incoming = current.unionByName(incoming.select(*current.columns))
    merged = reliable_checkpoint(sliced(latest(incoming)).repartition("slice"), "keyed_merge")
    if exists:
        overwrite_partitions(merged, table)
    else:
        merged.write.partitionBy("slice").saveAsTable(table)
    return spark.table(table).drop("slices", "slice")


def table_row_counts(spark: SparkSession, tables: Sequence[str], database: str) -> DataFrame:
    """One row per table with its number of rows."""
    parts = [
        spark.table(f"{database}.{t}").agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    directory: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Write each report to ``directory/<name>``; a failure does not stop the others.

    Reports are independent jobs, so up to four are written at once.
    Returns one row per report with its path, status and error text.
    """
    for name in reports:
        if not _REPORT.match(name):
            raise ValueError(f"not a report name: {name!r}")

    def write(item):
        name, df = item
        path = f"{directory.rstrip('/')}/{name}"
        try:
            df.write.mode("overwrite").format(fmt).save(path)
            return (name, path, "written", None)
        except Exception as exc:  # one report's failure is recorded, not raised
            return (name, path, "failed", f"{type(exc).__name__}: {exc}"[:500])

    with ThreadPoolExecutor(max_workers=4) as pool:
        statuses = list(pool.map(write, reports.items()))
    schema = "report string, path string, status string, error string"
    return spark.createDataFrame(statuses, schema)
