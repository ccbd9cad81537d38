"""Load jobs that write tables: the full warehouse load and the report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.plans.audit import audit_constraints
from cellarlake.plans.warehouse import Warehouse, build_warehouse
from cellarlake.schemas import SOURCE_FIELDS, WAREHOUSE_TABLES
from cellarlake.sources.catalog import create_tables, insert_select, reset_database, table_row_counts
from cellarlake.sources.lines import id_is_valid, unique_lines


def warehouse_full_load(
    spark: SparkSession, lines: DataFrame, database: str = "wine_warehouse", built: Warehouse | None = None
) -> DataFrame:
    """Replace the warehouse in ``database`` and audit it.

    Drops and recreates the database, declares the typed tables, stages the
    lines once each as 14 text columns (NULL read as '') in ``staging`` with
    the invalid-id lines moved to ``deleted_lines``, writes the six
    dimensions and the fact table, then audits the written tables into
    ``constraint_audit``.  Returns one row per warehouse table with its row
    count.  A rerun replaces everything and gives the same result.  Pass
    ``built`` to write a warehouse already built from the same lines.
    """
    reset_database(spark, database, replace=True)
    create_tables(spark, database)
    staged = unique_lines(lines).select(
        "file_id", "line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SOURCE_FIELDS]
    )
    staged.where(~id_is_valid()).write.saveAsTable(f"{database}.deleted_lines")
    staged.where(id_is_valid()).write.saveAsTable(f"{database}.staging")
    wh = built if built is not None else build_warehouse(lines)
    for name, df in wh.tables().items():
        insert_select(df, f"{database}.{name}")
    written = {t: spark.table(f"{database}.{t}") for t in WAREHOUSE_TABLES}
    audit_constraints(written).write.mode("overwrite").saveAsTable(f"{database}.constraint_audit")
    return table_row_counts(spark, WAREHOUSE_TABLES, database)
