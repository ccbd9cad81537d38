"""Session helpers: checkpoint location and lineage cutting."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session is configured with.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a private temporary folder; a cluster session
    without it is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="cellarlake-checkpoints-")
        sc.setCheckpointDir(folder)
        spark.conf.set(_CHECKPOINT_KEY, folder)
        return folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder before running cellarlake jobs on a cluster"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for a job's own files."""
    root = checkpoint_root(spark)
    return f"{root}/cellarlake/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the checkpoint folder and read it back.

    One write job computes the input once; the re-read plan has no lineage
    to recompute after an executor loss and carries file statistics, so
    adaptive execution can size later joins from the real data.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_copy(df: DataFrame, name: str = "temporary") -> Iterator[DataFrame]:
    """``df`` as :func:`reliable_checkpoint` gives it, for as long as the block runs; its files are then deleted.

    For wide data that only steps inside the block read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
