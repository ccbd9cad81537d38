"""Sources, de-duplication and the changelog sink shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PARTITIONS = "spark.sql.shuffle.partitions"
_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def arriving_lines(
    spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """A stream of review lines from Parquet files dropped into ``landing_dir``.

    A batch takes ``files_per_batch`` files or, if given, files of about
    ``bytes_per_batch`` in all.  Every batch costs the same jobs and visits the
    whole state however little it brings, so a backlog of many small files is
    best read by size.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)


def unique_arrivals(lines: DataFrame) -> DataFrame:
    """Each (file_id, line_no) once, however late or out of order its copies arrive.

    The state holds one key of two numbers per line and never expires, since
    a time limit would discard late lines along with old keys.
    """
    return lines.dropDuplicates(["file_id", "line_no"])


def changelog_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/_batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch replace, not
    repeat, what it wrote before a failure.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_batch={batch_id}")

    return write


def start_query(spark: SparkSession, writer: DataStreamWriter, available_now: bool = True) -> StreamingQuery:
    """Start a query that keeps its state on disk, in RocksDB, since state that never expires outgrows the memory.

    Every batch opens each partition of the state, and each of its tasks reports
    on all partitions, so these number twice the cores at most; a query keeps
    the number that it first started with.  It copies the session's settings
    when it starts; then the session gets its own back.
    """
    partitions = min(int(spark.conf.get(_PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)
    settings = {**_STATE_ON_DISK, _PARTITIONS: str(partitions)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_update_query(
    aggregated: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start an update-mode query into a changelog folder."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(output_path))
        .option("checkpointLocation", checkpoint)
    )
    return start_query(aggregated.sparkSession, writer, available_now)


def run_append_query(
    rows: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start an append query into the exactly-once Parquet file sink."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    return start_query(rows.sparkSession, writer, available_now)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """The most recent row per key of a changelog folder."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "_batch")]
    latest = F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
