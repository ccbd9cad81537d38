"""Large files read by many tasks, cut at a separator.

Spark hands a task a block of a file, whatever lies at its edges.  The
functions here keep a piece's place in its file, so that what depends on
earlier pieces (offsets, numbering, open quotes) can be carried from block to
block without any task seeing a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The columns that order pieces: file, block of the file, and place in the block.
PLACE = ("source_file", "block", "seq")


def check_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise ``FileNotFoundError`` naming the first path that no file matches."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
        if not path.getFileSystem(conf).globStatus(path):
            raise FileNotFoundError(f"file not found: {p}")


def read_pieces(spark: SparkSession, paths: Sequence[str] | str, separator: str) -> DataFrame:
    """What lies between separators: ``source_file, block, seq, piece`` and the file's size.

    ``piece`` holds the bytes as a string, not necessarily valid UTF-8.  A byte order mark at the
    start of a file is left out.  How files are cut into blocks may differ from one reading to the
    next, so write the result before using it twice.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    check_paths(spark, paths)
    return spark.read.option("lineSep", separator).text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("piece"), "_metadata.file_size",
    )


def total_before(pieces: DataFrame, value: str, name: str) -> DataFrame:
    """``pieces`` with ``name``: the sum of ``value`` over all earlier pieces of the file.

    Each block is summed on its own; only one row per block is ordered file by file.
    """
    in_file = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("source_file", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("source_file", "block").agg(F.sum(value).alias("_own")).select(
        "source_file", "block", F.coalesce(F.sum("_own").over(in_file), F.lit(0)).alias("_before"))
    return pieces.join(blocks, ["source_file", "block"]).select(
        *pieces.columns, (F.col("_before") + F.coalesce(F.sum(value).over(in_block), F.lit(0))).alias(name))
