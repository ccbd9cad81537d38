"""Load jobs: reruns replace or add nothing, merges are restart-safe, upserts idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarlake import jobs
from cellarlake.plans.loads import warehouse_full_load
from cellarlake.plans.merge_sql import MERGE_COUNTS_SQL
from cellarlake.plans.staging_reports import latest_per_id
from cellarlake.sources.catalog import merge_latest_into
from cellarlake.workspace import workspace

from .compare import assert_same_rows
from .conftest import duck_for

DIMS = ("countries", "provinces", "regions", "varieties", "tasters", "wineries")


def _counts(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def test_full_load_rerun_gives_same_tables(spark, data_root):
    lines = workspace(spark, f"{data_root}/sf0.001").lines
    first = _counts(warehouse_full_load(spark, lines, "test_wh"))
    names_first = sorted(tuple(r) for r in spark.table("test_wh.countries").collect())
    second = _counts(warehouse_full_load(spark, lines, "test_wh"))
    assert first == second
    assert sorted(tuple(r) for r in spark.table("test_wh.countries").collect()) == names_first
    audit = spark.table("test_wh.constraint_audit")
    failing = audit.where((F.col("violations") > 0) & (F.col("rule") != "max_length")).collect()
    assert failing == []


def test_latest_per_id_is_idempotent_and_order_free(spark, data_root):
    lines = workspace(spark, f"{data_root}/odd").lines
    once = sorted(tuple(r) for r in latest_per_id(lines).collect())
    twice = sorted(tuple(r) for r in latest_per_id(lines.unionByName(lines)).collect())
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    staged = latest_per_id(latest_per_id(halves[0]).unionByName(halves[1].select(*latest_per_id(halves[0]).columns)))
    assert once == twice == sorted(tuple(r) for r in staged.collect())


def test_keyed_merge_rerun_and_batches(spark, data_root):
    lines = workspace(spark, f"{data_root}/odd").lines
    one_pass = sorted(tuple(r) for r in merge_latest_into(latest_per_id(lines), "test_keyed.one", latest_per_id).collect())
    rerun = sorted(tuple(r) for r in merge_latest_into(latest_per_id(lines), "test_keyed.one", latest_per_id).collect())
    first, second = lines.randomSplit([0.5, 0.5], seed=11)
    merge_latest_into(latest_per_id(second), "test_keyed.two", latest_per_id)
    batched = merge_latest_into(latest_per_id(first), "test_keyed.two", latest_per_id)
    assert one_pass == rerun == sorted(tuple(r) for r in batched.collect())


def test_keyed_merge_rewrites_only_touched_slices(spark):
    newest = lambda rows: rows.groupBy("id").agg(F.max_by("note", "at").alias("note"), F.max("at").alias("at"))
    files = lambda: {r[0] for r in spark.table("test_keyed.slices").select(F.input_file_name()).distinct().collect()}
    merge_latest_into(spark.range(200).selectExpr("id", "'old' AS note", "1 AS at"), "test_keyed.slices", newest)
    before = files()
    merged = merge_latest_into(spark.createDataFrame([(7, "new", 2), (7, "older", 0)], "id bigint, note string, at int"), "test_keyed.slices", newest)
    assert len(before - files()) == len(files() - before) == 1
    assert merged.where("note = 'new'").count() == 1 and merged.count() == 200 and merged.columns == ["id", "note", "at"]


def test_full_load_stages_and_deletes_lines(spark, data_root):
    source = f"{data_root}/odd"
    jobs.warehouse_full_load(spark, source)
    staged = spark.table("wine_warehouse.staging")
    deleted = spark.table("wine_warehouse.deleted_lines")
    quarantined = jobs.invalid_id_quarantine(spark, source)
    assert deleted.count() == quarantined.count()
    assert staged.where(F.col("country").isNull()).count() == 0
    lines = workspace(spark, source).lines.dropDuplicates(["file_id", "line_no"]).count()
    assert staged.count() + deleted.count() == lines


def test_header_read_records_column_types(spark, data_root):
    records = jobs.inferred_file_read(spark, f"{data_root}/sf0.001")
    types = {r.column_name: r.inferred_type for r in spark.table("wine_landing.inferred_types").collect()}
    assert set(types) == set(records.columns) - {"file_id", "record_no"}
    assert types["country"] == "string" and types["description"] == "string"
    assert all(t in ("bigint", "double", "string") for t in types.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_job_continues_its_warehouse(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    database = jobs.folder_database("wine_warehouse_merge", source)
    for _ in range(2):
        merged = jobs.warehouse_incremental_merge(spark, source)
        assert_same_rows(merged, duck_for(source).execute(MERGE_COUNTS_SQL))
    reviews = spark.table(f"{database}.reviews")
    assert reviews.select("review_id").distinct().count() == reviews.count()


def test_upsert_job_merges_into_its_table(spark, data_root):
    source = f"{data_root}/odd"
    once = sorted(tuple(r) for r in jobs.review_upsert_latest(spark, source).collect())
    assert once == sorted(tuple(r) for r in jobs.review_upsert_latest(spark, source).collect())
