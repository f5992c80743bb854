"""Nearest reference name by edit distance, with exact candidate blocking.

Two strings at edit distance <= d differ in length by at most d, so each value is
only compared with reference names whose length lies within d of its own: an
equi-join on length instead of comparing every value with every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_by_edit_distance(values: DataFrame, value_col: str, refs: DataFrame, ref_col: str,
                             max_distance: int = 2) -> DataFrame:
    """Per value: the reference with the smallest Levenshtein distance (code points, on
    lower-cased text) when it is at most max_distance, ties by reference text; else null."""
    v = values.select(F.col(value_col).alias("__v")).distinct() \
        .withColumn("__lv", F.lower("__v")).withColumn("__len", F.length("__lv"))
    shifts = F.array(*[F.lit(i) for i in range(-max_distance, max_distance + 1)])
    r = (refs.select(F.col(ref_col).alias("__r")).distinct()
         .withColumn("__lr", F.lower("__r"))
         .withColumn("__len", F.explode(F.transform(shifts, lambda s: F.length("__lr") + s))))
    cand = v.join(r, "__len").withColumn("__d", F.levenshtein("__lv", "__lr", max_distance)) \
        .where((F.col("__d") >= 0) & (F.col("__d") <= max_distance))
    best = cand.groupBy("__v").agg(F.min(F.struct("__d", "__r")).alias("__b"))
    return (v.join(best, "__v", "left")
            .select(F.col("__v").alias(value_col), F.col("__b.__r").alias("suggestion"),
                    F.col("__b.__d").cast("int").alias("distance")))
