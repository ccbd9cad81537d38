"""A source folder's tables and the frames derived from them, built once per session.

Reports of one session share the warehouse dimensions and the cleaned
frame: both are materialised in the checkpoint folder the first time a
report needs them, like the tables a load job writes, and later reports
read them back instead of re-running the load.  When files of the folder's
review lines are added, removed or rewritten, everything is built anew.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from cellarlake.plans.exploration import clean_reviews
from cellarlake.plans.warehouse import Warehouse, build_warehouse
from cellarlake.session import reliable_checkpoint
from cellarlake.sources.lines import read_table

_LOCK = threading.Lock()
_OPEN: dict[tuple[str, str], tuple[tuple, "Workspace"]] = {}


def _files(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file under ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    listing = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while listing.hasNext():
        status = listing.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


class Workspace:
    """Tables of one source folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self._warehouse: Warehouse | None = None
        self._clean: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def lines(self) -> DataFrame:
        return self.table("review_lines")

    def warehouse(self) -> Warehouse:
        with _LOCK:
            if self._warehouse is None:
                self._warehouse = build_warehouse(self.lines)
            return self._warehouse

    def clean(self) -> DataFrame:
        with _LOCK:
            if self._clean is None:
                self._clean = reliable_checkpoint(clean_reviews(self.lines), "clean_reviews")
            return self._clean


def workspace(spark: SparkSession, source_dir: str) -> Workspace:
    """The workspace of ``source_dir`` in this Spark application, as long as its review lines stay the same."""
    folder = source_dir.rstrip("/")
    key, files = (spark.sparkContext.applicationId, folder), _files(spark, f"{folder}/review_lines.parquet")
    with _LOCK:
        if key not in _OPEN or _OPEN[key][0] != files:
            _OPEN[key] = (files, Workspace(spark, source_dir))
        return _OPEN[key][1]
