"""Join helpers: broadcast a side only when its size is proven small.

Tables whose row count follows from their parameters (the calendar, per-partition
offsets) are broadcast by hint after that bound is checked. Other lookups are left to
the planner, which broadcasts a side only while its size estimate is under
spark.sql.autoBroadcastJoinThreshold (re-checked at run time by adaptive execution)
and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_bounded(df: DataFrame, known_rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a table whose row count is known from its parameters (no job needed)."""
    return F.broadcast(df) if known_rows <= max_rows else df
