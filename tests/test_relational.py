"""General-purpose relational and cleaning operators on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellarlake.operators import cleaning as cl
from cellarlake.operators import relational
from cellarlake.operators.relational import (
    canonical_spellings,
    count_by,
    distinct_values,
    insert_ignore,
    keep_top_groups,
    top_k,
    top_ranked_per_group,
)


def test_distinct_values_keep_smallest_spelling(spark):
    # Made up for the test: spellings differing in case and accents, one decomposed.
    df = spark.createDataFrame([("Rosé",), ("ROSE",), ("rosé",), ("Syrah",), ("SYRAH",)], "v string")
    assert sorted(r.v for r in distinct_values(df, ["v"]).collect()) == ["ROSE", "SYRAH"]
    kept = {r.v: r.kept for r in canonical_spellings(df, "v").collect()}
    assert kept["rosé"] == "ROSE" and kept["Syrah"] == "SYRAH"


def test_rank_keeps_ties_and_top_k_breaks_them(spark):
    df = spark.createDataFrame([("a", 90, 1), ("a", 90, 2), ("a", 85, 3), ("b", 80, 4)], "g string, p int, i int")
    best = sorted(r.i for r in top_ranked_per_group(df, ["g"], [F.col("p").desc()]).collect())
    assert best == [1, 2, 4]
    assert [r.g for r in top_k(count_by(df, ["g"]), [F.col("review_count").desc(), F.col("g")], 1).collect()] == ["a"]


def test_insert_ignore_and_top_groups(spark):
    existing = spark.createDataFrame([("US",)], "name string")
    incoming = spark.createDataFrame([("US",), ("FRANCE",)], "name string")
    assert [r.name for r in insert_ignore(existing, incoming, ["name"]).collect()] == ["FRANCE"]
    assert insert_ignore(existing, incoming, None).count() == 2
    repeated = spark.createDataFrame([("us", 1), ("Rosé", 2), ("ROSE", 3), (None, 4), (None, 5)], "name string, n int")
    taken = insert_ignore(existing, repeated, ["name"]).collect()
    assert sorted((r.n, r.name) for r in taken) == [(3, "ROSE"), (4, None), (5, None)]
    rows = spark.createDataFrame([("x",), ("x",), ("y",), ("z",), ("z",), (None,)], "c string")
    kept, ranking = keep_top_groups(rows, "c", 2)
    assert [(r.c, r.position, r.review_count) for r in ranking.orderBy("position").collect()] == [("x", 1, 2), ("z", 2, 2)]
    assert sorted(r.c for r in kept.collect()) == ["x", "x", "z", "z"]


def test_cleaning_filters(spark):
    df = spark.createDataFrame(
        [("1", " a ", 10.0), ("x2", "", None), (None, "  ", 80.0), ("3", "Málbec blend", 0.0)],
        "id string, v string, price double",
    )
    assert [r.id for r in cl.delete_invalid_ids(df).collect()] == ["1", "3"]
    assert [r.id for r in cl.filter_non_blank(df, "v").collect()] == ["1", "3"]
    assert [r.id for r in cl.filter_like(df, "v", "malbec").collect()] == ["3"]
    assert cl.filter_contains(df, "v", "malbec").count() == 0
    assert [r.price for r in cl.cap_outliers(df, "price", 73).collect()] == [10.0, 0.0]
    assert [r.price for r in cl.filter_positive(df, "price").collect()] == [10.0, 80.0]
    assert cl.exclude_label(df, "v", " a ").count() == 3
    filled = cl.impute_median(cl.fill_text_nulls(df, "N/A"), ["price"]).collect()
    assert [r.price for r in filled] == [10.0, 10.0, 80.0, 0.0]
    assert cl.drop_duplicate_rows(df.unionByName(df)).count() == 4
    assert cl.drop_if_present(df, "ID").columns == ["v", "price"]
    assert cl.filter_equals(df, "v", " A ", collated=True).count() == 1
    assert cl.filter_not_null(df, ["id", "price"]).count() == 2


def test_join_listed_is_the_plain_join(spark, monkeypatch):
    rows = spark.range(500).selectExpr("nullif(id % 200, 7) AS k", "id AS n")
    keys = spark.range(0, 300, 3).selectExpr("id AS k").unionByName(spark.createDataFrame([(None,), (3,)], "k long"))
    plain = {how: sorted(r.n for r in rows.join(keys, "k", how).collect()) for how in ("left_semi", "left_anti")}
    for how in plain:
        assert sorted(r.n for r in relational.join_listed(rows, keys, "k", how).collect()) == plain[how]
    kept = relational.join_listed(rows, keys.limit(0), "k", "left_anti")
    assert kept.columns == rows.columns and kept.count() == 500
    monkeypatch.setattr(relational, "MOST_HASHES", 5)
    for how in plain:
        assert sorted(r.n for r in relational.join_listed(rows, keys, "k", how).collect()) == plain[how]
