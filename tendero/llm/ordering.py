"""Global row positions and running totals without a single-task window.

Rows are range-partitioned and sorted across the cluster.  Each partition
numbers its rows and sums their weights on its own, the result is written once
(so the sampled range boundaries can't change between uses), and only the
totals per partition - one row per task - are summed in order to give each
partition its starting point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.session import materialise


def with_positions(df: DataFrame, order: list[Column], weight: str) -> DataFrame:
    """Add each row's place in the order ``order`` and what comes before it.

    ``position`` is the 0-based number of the row, ``before`` the sum of the
    non-null long column ``weight`` over all earlier rows, ``total`` its sum
    over the table.  Rows that tie keep the order in which they were read; as
    the tie-break is part of the range key, many equal rows spread over
    several tasks.
    """
    tied = df.withColumn("_read_order", F.monotonically_increasing_id())
    ordered = tied.orderBy(*order, "_read_order").drop("_read_order")
    extra = [T.StructField(n, T.LongType(), False) for n in ("_part", "_row", "_sum")]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            n = batch.num_rows
            weights = batch.column(batch.schema.get_field_index(weight)).to_numpy(
                zero_copy_only=False).astype(np.int64)
            sums = total + np.cumsum(weights)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, part, np.int64)),
                 pa.array(np.arange(row, row + n, dtype=np.int64)), pa.array(sums - weights)],
                names=[*batch.schema.names, "_part", "_row", "_sum"])
            row, total = row + n, int(sums[-1]) if n else total

    swept = materialise(ordered.mapInArrow(sweep, T.StructType([*df.schema.fields, *extra])),
                        "positions")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (swept.groupBy("_part").agg(F.count("*").alias("n"), F.sum(weight).alias("w"))
              .select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_rows_before"),
                      F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("_sum_before"),
                      F.sum("w").over(Window.partitionBy()).alias("total")))
    # one row per task of the sort, whatever the size of the table
    return swept.join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_rows_before") + F.col("_row")).alias("position"),
        (F.col("_sum_before") + F.col("_sum")).alias("before"), "total")


def numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``, the 0-based place of each row under ``order``, in SQL functions only."""
    row_bits = 33  # monotonically_increasing_id: partition above these bits, row below
    placed = materialise(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()),
                         "numbered")
    part, row = F.shiftright("_at", row_bits), F.col("_at").bitwiseAND((1 << row_bits) - 1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).count()
              .select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    # one row per task of the sort, whatever the size of the table
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select(*df.columns, (F.col("_before") + row).alias("position")))
