"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.  Dimension rows are a few
# short strings, so this keeps a broadcast well under a hundred megabytes.
BROADCAST_ROW_LIMIT = 500_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``limit`` rows.

    The count is measured, not estimated.  Beyond the limit the join falls back to a shuffled join
    chosen by the optimizer (and may still become a broadcast at run time under adaptive execution).
    """
    return F.broadcast(df) if df.count() <= limit else df
