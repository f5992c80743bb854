"""Approximate aggregates, heavy hitters and reproducible sampling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts (3 sigma stays
# well inside a 5% relative error budget).
DISTINCT_RSD = 0.01

# Rank accuracy of percentile_approx: the rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], col: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct values of col per group (mergeable sketches, no shuffle of values)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, keys: list[str], col: str, levels: list[float], names: list[str],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quantiles (values taken from the data) per group."""
    q = F.percentile_approx(F.col(col).cast("double"), levels, accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, min_share: float, out: str) -> DataFrame:
    """Values holding at least min_share of all rows, with their row counts.

    Counts are exact (map-side partial counts, one shuffle of one row per value and
    task); the total is a scalar taken from the same aggregate. The share is compared
    as a fraction in integers, so a value at exactly the threshold is kept.
    """
    share = Fraction(min_share).limit_denominator(1_000_000)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.select(F.sum("__n")).scalar()
    keep = F.col("__n") * share.denominator >= total * share.numerator
    return counts.where(keep).select(col, F.col("__n").cast("double").alias(out))


def bernoulli_sample(df: DataFrame, key_cols: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability `fraction`, decided by a seeded hash
    of its key: reproducible and independent of partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))
