"""Intermediate tables in the shared folder named by spark.checkpoint.dir."""

from __future__ import annotations

from pyspark.sql import DataFrame

from souk.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once as Parquet and read it back.

    The plan behind it is cut: later steps read the files, which survive lost executors,
    instead of repeating the work. The files stay, as the returned table reads them.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
