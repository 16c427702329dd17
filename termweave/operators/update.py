"""Keyed update of an immutable table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_from(target: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Return ``target`` with ``columns`` replaced by the values in ``changes`` where ``key`` matches.

    ``changes`` must hold at most one row per key.  A match marker decides, so a change may set a
    value to null.  Column order and all other columns are kept.
    """
    marked = changes.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = target.join(marked, key, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(out)
