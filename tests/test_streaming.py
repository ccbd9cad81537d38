"""Streaming jobs over made-up arrival files, stopped and restarted between deliveries."""

from __future__ import annotations

import glob
import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cellarlake.plans.warehouse import build_warehouse
from cellarlake.streaming import lines as sl
from cellarlake.streaming.common import arriving_lines
from cellarlake.streaming.facts import FactStream

from .fixtures import edge_lines


def _deliver(df, folder, stamp):
    df.coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.endswith(".parquet") and os.path.getmtime(path) > 1_500_000_000:
            os.utime(path, (stamp, stamp))


def _run_twice(spark, lines, start):
    folder = tempfile.mkdtemp(prefix="cellarlake-arrivals-")
    first = lines.where(F.col("line_no") <= 5)
    second = lines.where(F.col("line_no") > 5)
    for i, part in enumerate([first, second]):
        _deliver(part, folder, 1_000_000_000 + i)
        queries = start(arriving_lines(spark, folder, lines.schema))
        for q in queries:
            q.awaitTermination()
            q.stop()


def test_staging_and_counts_survive_restart(spark):
    lines = edge_lines(spark)
    logged_twice = lines.unionByName(lines.where(F.col("line_no") == 2))
    out = tempfile.mkdtemp(prefix="cellarlake-stream-")
    _run_twice(
        spark,
        logged_twice,
        lambda s: sl.start_staging(s, f"{out}/staging", f"{out}/quarantine", f"{out}/ck1")
        + [sl.start_country_counts(s, f"{out}/counts", f"{out}/ck2")],
    )
    staged = spark.read.parquet(f"{out}/staging")
    assert staged.count() == 9 and staged.select("file_id", "line_no").distinct().count() == 9
    assert [r.id for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["x9"]
    counts = {r.country: r.line_count for r in sl.country_counts(spark, f"{out}/counts").collect()}
    assert counts == {"ARGENTINA": 5, "US": 3}


def test_fact_stream_matches_full_load(spark):
    lines = edge_lines(spark)
    out = tempfile.mkdtemp(prefix="cellarlake-stream-")
    loader = FactStream(spark, f"{out}/load")
    _run_twice(spark, lines, lambda s: [loader.start(s, f"{out}/ck")])
    got = sorted(tuple(r) for r in loader.named_facts().collect())
    wh = build_warehouse(lines)
    regions = wh.regions.select("region_id", F.col("name").alias("region"), "province_id")
    provinces = wh.provinces.select("province_id", F.col("name").alias("province"), "country_id")
    countries = wh.countries.select("country_id", F.col("name").alias("country"))
    expected = (
        wh.facts.join(regions.join(provinces, "province_id").join(countries, "country_id"), "region_id", "left")
        .join(wh.varieties.select("variety_id", F.col("name").alias("variety")), "variety_id", "left")
        .join(wh.tasters.select("taster_id", F.col("name").alias("taster"), F.col("twitter_handle").alias("taster_handle")), "taster_id", "left")
        .join(wh.wineries.select("winery_id", F.col("name").alias("winery")), "winery_id", "left")
        .select("file_id", "line_no", "country", "province", "region", "variety", "taster", "taster_handle", "winery", "points", "price")
    )
    assert got == sorted(tuple(r) for r in expected.collect())
    assert len(got) == 11


def test_resends_and_hourly_windows(spark):
    lines = edge_lines(spark)
    out = tempfile.mkdtemp(prefix="cellarlake-stream-")
    _run_twice(
        spark,
        lines,
        lambda s: [
            sl.start_resend_detection(s, f"{out}/first", f"{out}/ck1"),
            sl.start_hourly_arrivals(s, f"{out}/hourly", f"{out}/ck2"),
        ],
    )
    firsts = sl.first_copies(spark, f"{out}/first").collect()
    assert len(firsts) == 10
    hourly = sl.hourly_arrivals(spark, f"{out}/hourly").collect()
    assert [(r.line_count, r.invalid_id_count) for r in hourly] == [(10, 1)]


def test_lines_out_of_order_are_all_staged(spark):
    """Made-up files whose lines span five weeks in random order, one file a batch."""
    draw = random.Random(1)
    lines = edge_lines(spark).where("line_no = 1").drop("file_id", "line_no", "received_at")
    folder, out = (tempfile.mkdtemp(prefix="cellarlake-stream-") for _ in range(2))
    numbered = lines.crossJoin(spark.createDataFrame(
        [(f, n, datetime(2026, 1, 1) + timedelta(days=draw.randrange(35))) for f in range(30) for n in range(5)],
        "file_id bigint, line_no bigint, received_at timestamp",
    ))
    numbered.repartition(30, "line_no", "received_at").write.mode("append").parquet(folder)
    for query in sl.start_staging(arriving_lines(spark, folder, numbered.schema), f"{out}/s", f"{out}/q", f"{out}/ck"):
        query.awaitTermination()
    assert spark.read.parquet(f"{out}/s").count() == 150


def test_backlog_of_small_files_is_one_batch_with_state_on_disk(spark):
    lines = edge_lines(spark)
    folder, out = (tempfile.mkdtemp(prefix="cellarlake-stream-") for _ in range(2))
    lines.repartition(10, "line_no").write.mode("append").parquet(folder)
    settings = dict(spark.conf.getAll)
    sl.start_country_counts(
        arriving_lines(spark, folder, lines.schema, bytes_per_batch=1 << 20), f"{out}/counts", f"{out}/ck"
    ).awaitTermination()
    assert len(glob.glob(f"{folder}/*.parquet")) > 1 and os.listdir(f"{out}/counts") == ["_batch=0"]
    assert glob.glob(f"{out}/ck/state/**/*.changelog", recursive=True) and dict(spark.conf.getAll) == settings
    assert {r.country: r.line_count for r in sl.country_counts(spark, f"{out}/counts").collect()} == {"ARGENTINA": 5, "US": 3}


def test_state_has_few_partitions(spark):
    lines, folder = edge_lines(spark), tempfile.mkdtemp(prefix="cellarlake-stream-")
    _deliver(lines, f"{folder}/arrivals", 1_000_000_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = sl.start_hourly_arrivals(arriving_lines(spark, f"{folder}/arrivals", lines.schema), f"{folder}/hourly", f"{folder}/ck")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]}
    assert partitions == {min(50, 2 * spark.sparkContext.defaultParallelism)}


@pytest.mark.parametrize("start", [
    pytest.param(lambda s, out: [sl.start_country_counts(s, f"{out}/counts", f"{out}/ck")], id="country_counts"),
    pytest.param(lambda s, out: sl.start_staging(s, f"{out}/staging", f"{out}/quarantine", f"{out}/ck"), id="staging"),
])
def test_counts_and_staging_have_few_state_partitions(spark, start):
    lines, folder = edge_lines(spark), tempfile.mkdtemp(prefix="cellarlake-stream-")
    _deliver(lines, f"{folder}/arrivals", 1_000_000_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        queries = start(arriving_lines(spark, f"{folder}/arrivals", lines.schema), folder)
        for query in queries:
            query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for query in queries:
        partitions = {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]}
        assert partitions == {min(50, 2 * spark.sparkContext.defaultParallelism)}
