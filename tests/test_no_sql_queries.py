"""Queries without reference SQL, checked against brute force, exact answers or round trips."""

from __future__ import annotations

import duckdb
import pytest

from cellarlake import jobs
from cellarlake.plans import exploration_reports as er
from cellarlake.plans import warehouse_reports as wr
from cellarlake.workspace import workspace

FOLDERS = ["sf0.001", "odd"]


def _staged(data_root, folder):
    return f"""
        SELECT DISTINCT file_id, line_no, country, winery, taster_name, taster_twitter_handle
        FROM read_parquet('{data_root}/{folder}/review_lines.parquet') WHERE regexp_full_match(id, '[0-9]+')
    """


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_wineries_within_five_percent(spark, data_root, folder):
    exact = duckdb.connect().execute(f"""
        WITH s AS ({_staged(data_root, folder)}),
        k AS (SELECT trim(upper(coalesce(country, ''))) AS c, trim(coalesce(winery, '')) AS w FROM s)
        SELECT min(c), count(*), count(DISTINCT CASE WHEN w <> '' THEN strip_accents(lower(w)) END)
        FROM k WHERE c <> '' GROUP BY strip_accents(lower(c))
    """).fetchall()
    got = {r.country: (r.line_count, r.wineries) for r in jobs.approx_distinct_wineries_by_country(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == {c for c, _, _ in exact}
    for country, lines, wineries in exact:
        assert got[country][0] == lines
        assert abs(got[country][1] - wineries) <= max(1, 0.05 * wineries)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quartiles_rank_error(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    clean = workspace(spark, source).clean()
    prices = {}
    for r in clean.select("country", "price").collect():
        prices.setdefault(r.country, []).append(r.price)
    got = {r.country: r for r in er.approx_price_quartiles_by_country(clean).collect()}
    assert set(got) == set(prices)
    for country, values in prices.items():
        values.sort()
        n = len(values)
        row = got[country]
        assert row.n == n
        for q, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_components_match_union_find(spark, data_root, folder):
    pairs = duckdb.connect().execute(f"""
        WITH s AS ({_staged(data_root, folder)})
        SELECT trim(coalesce(taster_name, '')) AS n, trim(coalesce(taster_twitter_handle, '')) AS h FROM s
    """).fetchall()
    key = lambda v: v.lower()  # the tables hold no accented taster names or handles
    names, lines = {}, {}
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for n, h in pairs:
        if not n:
            continue
        names[key(n)] = min(names.get(key(n), n), n)
        lines[key(n)] = lines.get(key(n), 0) + 1
        parent.setdefault(("n", key(n)), ("n", key(n)))
        if h:
            parent.setdefault(("h", key(h)), ("h", key(h)))
            parent[find(("n", key(n)))] = find(("h", key(h)))
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        member_names = [names[k] for kind, k in members if kind == "n"]
        handles = sum(1 for kind, _ in members if kind == "h")
        for kind, k in members:
            if kind == "n":
                expected[names[k]] = (min(member_names), handles, lines[k])
    got = {r.taster: (r.identity, r.handle_count, r.line_count) for r in jobs.taster_identity_components(spark, f"{data_root}/{folder}").collect()}
    assert got == expected


def test_report_exports_round_trip(spark, data_root):
    source = f"{data_root}/sf0.001"
    statuses = jobs.exploration_report_export(spark, source).collect()
    assert statuses and all(s.status == "written" for s in statuses)
    charts = er.chart_tables(workspace(spark, source).clean())
    for s in statuses:
        written = spark.read.parquet(s.path)
        expected = charts[s.report]
        assert sorted(map(repr, written.collect())) == sorted(map(repr, expected.select(*written.columns).collect()))
    saved = jobs.warehouse_report_export(spark, source).collect()
    assert all(s.status == "written" for s in saved)
    top = sorted(tuple(r) for r in spark.table("wine_reports.top_countries").collect())
    assert top == sorted(tuple(r) for r in wr.top_countries(workspace(spark, source).warehouse()).collect())

