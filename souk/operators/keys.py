"""Surrogate and ordinal keys that stay distributed.

A global row_number would run in one task. Instead rows are hashed into a fixed
number of buckets and numbered within each bucket in a total order of their content.

- assign_unique_keys interleaves the buckets above the start value: unique,
  reproducible keys in one shuffle (used for the star tables). It gathers nothing per
  bucket, so there are enough of them to hold about a million rows each of a trillion.
- assign_dense_keys also counts the bucket sizes (a table of at most `buckets` rows)
  and shifts each bucket by the sizes of the earlier ones: exactly start+1 .. start+N.

Both are independent of how the input happens to be partitioned, because the bucket
count is fixed and rows equal in every ordering column are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.joins import broadcast_bounded

DENSE_KEY_BUCKETS = 1 << 14   # one row each in the table of offsets
UNIQUE_KEY_BUCKETS = 1 << 20


def assign_dense_keys(df: DataFrame, key: str, start: int | Column = 0,
                      order_cols: list[str] | None = None, buckets: int = DENSE_KEY_BUCKETS) -> DataFrame:
    """Add `key` = start+1 .. start+N, one per row, as identity columns do across appends.

    order_cols (default: every column) orders rows within a bucket; rows equal in all
    of them are interchangeable, so the assignment is reproducible.
    """
    cols = order_cols or [c for c in df.columns]
    bucket, rn, offset = "__kb", "__kn", "__ko"
    hashed = df.withColumn(bucket, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int"))
    sizes = hashed.groupBy(bucket).count()
    offsets = sizes.select(
        bucket,
        (F.sum("count").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))).alias(offset))
    numbered = hashed.withColumn(rn, F.row_number().over(Window.partitionBy(bucket).orderBy(*[F.col(c) for c in cols])))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = (numbered.join(broadcast_bounded(offsets, buckets), bucket)
           .withColumn(key, (start_col + F.coalesce(F.col(offset), F.lit(0)) + F.col(rn)).cast("long")))
    return out.select(key, *df.columns)


def assign_unique_keys(df: DataFrame, key: str, start: int | Column = 0,
                       order_cols: list[str] | None = None, buckets: int = UNIQUE_KEY_BUCKETS) -> DataFrame:
    """Add `key`: unique positive integers above `start`, in one pass.

    Rows are numbered within their hash bucket (one shuffle); the key interleaves the
    buckets: start + (rank - 1) * buckets + bucket + 1. Keys are reproducible and
    partitioning-independent but not dense; use assign_dense_keys for exactly
    start+1 .. start+N.
    """
    cols = order_cols or [c for c in df.columns]
    bucket, rn = "__kb", "__kn"
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = (df.withColumn(bucket, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)))
                .withColumn(rn, F.row_number().over(Window.partitionBy(bucket).orderBy(*[F.col(c) for c in cols]))))
    keyed = numbered.withColumn(key, (start_col + (F.col(rn) - 1) * buckets + F.col(bucket) + 1).cast("long"))
    return keyed.select(key, *df.columns)


def ordinal_key(df: DataFrame, key: str, order_cols: list[str], key_type: str = "int") -> DataFrame:
    """Number the rows 1..N in the given order, as the first column.

    For bounded reference tables only (the window holds every row in one task).
    """
    w = Window.orderBy(*[F.col(c) for c in order_cols])
    return df.select(F.row_number().over(w).cast(key_type).alias(key), *df.columns)
