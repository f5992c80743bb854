"""Deterministic deduplication: keep one row per key by an explicit order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.keys import UNIQUE_KEY_BUCKETS

FREQUENT_KEYS = 64


def keep_first(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """One row per key: the first by `order` (which should be a total order).

    Planned as a top-1 window; Spark trims each key to one row per map task before
    the shuffle, so even a key holding a third of the rows moves few rows.
    """
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """The most frequent keys, one row each, as estimated in one pass."""
    return df.agg(F.expr(f"approx_top_k(`{key}`, {FREQUENT_KEYS})").alias("top")).select(F.explode("top.item").alias(key))


def without_beaten(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The rows but for those of the most frequent keys that another row of the key precedes.

    Which keys are frequent is estimated. That decides only how many rows go, as a dropped row
    is never the first of its key.
    """
    rank = F.struct(*order)
    best = (df.select(key, *order).join(F.broadcast(frequent_keys(df, key)), key, "left_semi")
            .groupBy(F.col(key).alias("__key")).agg(F.min(rank).alias("__best")))
    joined = df.join(F.broadcast(best), F.col(key) == F.col("__key"), "left")
    return joined.where(F.col("__best").isNull() | (rank <= F.col("__best"))).select(*df.columns)


def keep_first_of_many(df: DataFrame, key: str, order: list[str], number: str | None = None) -> DataFrame:
    """One row per key, the first by the columns of `order`, for large tables with few copies.

    keep_first sorts the whole input before its shuffle to trim it, which gains nothing where most keys
    occur once. Here only frequent keys are trimmed, and rows are sorted after the shuffle.
    `number` adds a unique positive integer for each row, which depends on the keys alone and
    takes no shuffle of its own.
    """
    bucket, rn = "__kb", "__kn"
    dealt = (without_beaten(df, key, order)
             .withColumn(bucket, F.pmod(F.xxhash64(key), F.lit(UNIQUE_KEY_BUCKETS))).repartition(bucket))
    first = keep_first(dealt, [bucket, key], [F.col(c).asc() for c in order])
    if number:
        numbered = first.withColumn(rn, F.row_number().over(Window.partitionBy(bucket).orderBy(key)))
        first = numbered.withColumn(number, (F.col(rn) - 1) * UNIQUE_KEY_BUCKETS + F.col(bucket) + 1)
    return first.drop(bucket, rn)
