"""Taster spellings, reloads after new files, and long identity chains."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellarlake import jobs
from cellarlake.operators.graph import connected_components
from cellarlake.plans.warehouse import build_warehouse
from cellarlake.plans.warehouse_reports import priciest_tasters

from .fixtures import edge_lines


def test_a_taster_has_one_name_whatever_the_handle(spark):
    line = edge_lines(spark).where("line_no = 1")
    spelled = line.withColumns({"taster_name": F.lit("ANA"), "taster_twitter_handle": F.lit("@a"), "price": F.lit("10")})
    other = spelled.withColumns({"taster_name": F.lit("Ana"), "taster_twitter_handle": F.lit("@b"), "line_no": F.lit(99)})
    warehouse = build_warehouse(spelled.unionByName(other.select(spelled.columns)))
    assert sorted((r.name, r.twitter_handle) for r in warehouse.tasters.collect()) == [("ANA", "@a"), ("ANA", "@b")]
    assert [r.taster for r in priciest_tasters(warehouse).collect()] == ["ANA"]


def test_new_files_are_seen_in_the_same_session(spark, tmp_path):
    lines = edge_lines(spark)
    lines.where("line_no <= 5").write.parquet(f"{tmp_path}/review_lines.parquet")
    before = jobs.build_reviews_fact(spark, str(tmp_path)).count()
    lines.where("line_no > 5").write.mode("append").parquet(f"{tmp_path}/review_lines.parquet")
    assert jobs.build_reviews_fact(spark, str(tmp_path)).count() > before


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5), (None, 7)], "src int, dst int")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}
