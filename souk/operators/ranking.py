"""Global ordinals without a single-task window.

The rows are range-partitioned and sorted by Spark (a distributed sort); each row
then knows its partition and its position inside it. The result is checkpointed to
the shared checkpoint folder so that positions cannot change if a task is re-run,
and the per-partition row counts (one row per partition) give each partition's
offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.joins import broadcast_bounded
from souk.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_ordinal(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Add rank_col = 1..N following `order`, which must be a total order."""
    checkpoint_root(df.sparkSession)
    pid, mid, cnt, off = "__pid", "__mid", "__cnt", "__off"
    positioned = (df.orderBy(*order)
                  .withColumn(pid, F.spark_partition_id())
                  .withColumn(mid, F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    partitions = positioned.rdd.getNumPartitions()
    counts = positioned.groupBy(pid).agg(F.count(F.lit(1)).alias(cnt))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum(cnt).over(before), F.lit(0)).alias(off))
    local = F.col(mid) - F.shiftleft(F.col(pid).cast("long"), _INDEX_BITS)
    return (positioned.join(broadcast_bounded(offsets, max(partitions, 1)), pid)
            .withColumn(rank_col, (F.col(off) + local + 1).cast("long"))
            .drop(pid, mid, off))
