"""Small hand-made inputs with known answers."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = (
    "id string, country string, description string, designation string, points string, price string, "
    "province string, region_1 string, region_2 string, taster_name string, taster_twitter_handle string, "
    "title string, variety string, winery string, file_id bigint, line_no bigint, received_at timestamp"
)

# Made up for the tests: ten review lines exercising trimming, case and accent
# folding, a taster with two handles, thousands of dollars, a missing price,
# a corrupt id and unparseable numbers.  None marks an empty field.
EDGE_ROWS = [
    # id, country, province, region_1, variety, winery, taster, handle, points, price, title
    ("0", "Argentina", "Mendoza", "Uco", "Malbec", "Alto", "Ana", "@a", "90", "20", "T1"),
    ("1", "Argentina", "Mendoza", "Uco", "Malbec", "Alto", "Ana", "@a", "90", "20.0", "T1"),
    ("2", " argentina ", "Mendoza", "Uco", "Malbec-Merlot", "Alto", "Ana", "@a", "90", "1200", "T2"),
    ("3", "Argentina", "Mendoza", "Uco", "Malbec", "Alto", "Ana", "@a", "95", None, "T3"),
    ("4", "Argentina", "Mendoza", None, "Malbec", "Bajo", None, None, "88", "73", "T4"),
    ("5", "US", "California", "Napa Valley", "Rosé", "Cove", "Bo", "@b1", "87", "10.01", "T5"),
    ("6", "US", "California", "Napa Valley", "ROSE", "Cove", "Bo", "@b2", "87", "10.00", "T6"),
    ("7", "US", "California", "Napa Valley", "Syrah", "Cove", "Cy", None, None, "0", "T7"),
    ("8", None, "Mendoza", "Uco", "Syrah", "Dune", "Cy", None, "84", "1e1", "T8"),
    ("x9", "US", "California", "Napa Valley", "Syrah", "Cove", "Cy", None, "85", "n.d.", "T9"),
]


def edge_lines(spark: SparkSession) -> DataFrame:
    """The ten edge rows as logged review lines of one file."""
    base = datetime.datetime(2026, 3, 1, 12, 0, 0)
    rows = []
    for i, (rid, country, province, region, variety, winery, taster, handle, points, price, title) in enumerate(EDGE_ROWS):
        rows.append(
            (rid, country, "d", "z", points, price, province, region, "z", taster, handle, title, variety, winery,
             1, i + 1, base + datetime.timedelta(minutes=i))
        )
    return spark.createDataFrame(rows, LINE_SCHEMA)


def write_delivered_files(source: str) -> str:
    """Write the files whose records ``source`` holds to a new folder; returns the pattern of their paths."""
    query = f"SELECT DISTINCT file_id, record_no, raw FROM '{source}/landing_records.parquet' ORDER BY ALL"
    target = tempfile.mkdtemp(prefix="cellarlake-files-")
    for file_id, _, raw in duckdb.connect().execute(query).fetchall():
        with open(os.path.join(target, f"wr_20260101_{file_id}.csv"), "ab") as fh:
            fh.write(bytes(raw))
    return f"{target}/*.csv"
