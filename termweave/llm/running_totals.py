"""Running totals over a whole table, or over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets that each group is spread over: a power of two, at least this many times the shuffle partitions.
BUCKETS_PER_PARTITION = 4


def running_totals(rows: DataFrame, group: list[str], order: str, ties: list[str | Column], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``{new: value}`` of ``totals``, the sum of ``value`` over the group's earlier rows.

    Rows are ordered by the 64-bit hash column ``order``, then by ``ties``.  The hash range is cut into equal
    buckets: each bucket is summed (combined before the shuffle), the bucket sums of a group are added up,
    and only rows of one bucket are sorted together.  The number of buckets follows the shuffle partitions and
    doesn't change the result.
    """
    wanted = BUCKETS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(4, (wanted - 1).bit_length())
    rows = rows.withColumn("_bucket", F.shiftright(F.col(order), 64 - bits))
    key = [*group, "_bucket"]
    sums = rows.groupBy(*key).agg(*[F.sum(v).alias(f"_all_{n}") for n, v in totals.items()])
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select(*key, *[F.coalesce(F.sum(f"_all_{n}").over(earlier), F.lit(0)).alias(f"_base_{n}") for n in totals])
    own = Window.partitionBy(*key).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.select("*", *[F.coalesce(F.sum(v).over(own), F.lit(0)).alias(f"_own_{n}") for n, v in totals.items()])
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in key]
    joined = summed.alias("l").join(base.alias("r"), reduce(and_, same))
    kept = [F.col(f"l.{c}") for c in rows.columns if c != "_bucket"]
    return joined.select(*kept, *[(F.col(f"l._own_{n}") + F.col(f"r._base_{n}")).alias(n) for n in totals])
