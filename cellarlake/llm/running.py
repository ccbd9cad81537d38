"""Running totals over a whole table in a global order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlake.session import reliable_checkpoint


def running_total(df: DataFrame, order: list[Column], value: str, total: str) -> DataFrame:
    """``df`` with ``total``: the sum of the integer column ``value`` up to and including each row.

    Rows are range-partitioned and sorted, each partition sums its own rows,
    and the sums of the partitions before it (one number per partition) are
    added.  No task sees more than its range.  Rows that tie on ``order``
    must be interchangeable.
    """
    at = df.columns.index(value)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            if batch.num_rows:
                sums = before + np.cumsum(batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64))
                before = int(sums[-1])
                batch = batch.append_column("_part", pa.array(np.full(len(sums), part, np.int32)))
                yield batch.append_column("_within", pa.array(sums))

    schema = T.StructType([*df.schema, T.StructField("_part", T.IntegerType()), T.StructField("_within", T.LongType())])
    summed = reliable_checkpoint(
        df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add_up, schema), "running_total"
    )
    before, offsets = 0, []
    for row in summed.groupBy("_part").agg(F.max("_within").alias("own")).orderBy("_part").collect():
        offsets.append((row["_part"], before))
        before += row["own"]
    starts = df.sparkSession.createDataFrame(offsets, "_part int, _before bigint")
    return summed.join(starts, "_part").select(*df.columns, (F.col("_before") + F.col("_within")).alias(total))
