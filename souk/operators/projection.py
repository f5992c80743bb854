"""Projections tolerant of absent optional columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_available(df: DataFrame, wanted: list[str], renames: dict[str, str] | None = None,
                      fill_missing: dict[str, str] | None = None) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order, then rename them.

    `fill_missing` maps an absent column to the type of a null column put in its place,
    so that a typed target keeps its shape.
    """
    renames = renames or {}
    fill_missing = fill_missing or {}
    cols = []
    for c in wanted:
        if c in df.columns:
            cols.append(F.col(c).alias(renames.get(c, c)))
        elif c in fill_missing:
            cols.append(F.lit(None).cast(fill_missing[c]).alias(renames.get(c, c)))
    return df.select(*cols)
