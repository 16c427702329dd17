"""Surrogate keys and per-key winners."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.session import materialize


def max_id(df: DataFrame, col: str = "id") -> int:
    """Highest value of ``col`` (0 for an empty table)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, start: int, id_col: str = "id") -> tuple[DataFrame, int]:
    """Give ``rows`` the distinct ids ``start + 1 .. start + n``, in no particular order.

    The rows are written out once (:func:`~termweave.session.materialize`).  A row's id is its place in its file plus the
    rows of the files before it, so nothing is shuffled or sorted, and only one count per file is collected.  The
    files don't change, so a task that runs again gives the same ids.

    Returns the numbered DataFrame and the last id used.
    """
    return number_rows(materialize(rows), start, id_col)


def number_rows(written: DataFrame, start: int, id_col: str) -> tuple[DataFrame, int]:
    """Give the rows of a table read from Parquet files the ids ``start + 1 .. start + n`` in the order in which they were written.

    Returns the numbered DataFrame and the last id used.
    """
    sizes = written.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("n")).orderBy("_file").collect()
    before = list(accumulate((row.n for row in sizes), initial=start))
    offsets = written.sparkSession.createDataFrame([(row._file, n) for row, n in zip(sizes, before)], "_file string, _before long")
    placed = written.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    numbered = placed.join(F.broadcast(offsets), "_file").withColumn(id_col, F.col("_before") + F.col("_row") + 1)
    return numbered.drop("_file", "_row", "_before"), before[-1]


def nulls_last_key(*cols: Column | str) -> list[Column]:
    """Struct fields that make a struct ``min`` order ascending with nulls last."""
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.extend([c.isNull(), c])
    return out


def first_per_key(df: DataFrame, key: list[str], order: list[Column | str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the one that is lowest in ``order`` (ascending, nulls last).

    Implemented as ``min`` over a struct, which Spark aggregates partially before the shuffle, so a
    key holding a large share of the rows costs no more than any other key.
    """
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(nulls_last_key(*order))]
    packed = F.struct(*order_fields, *[F.col(c).alias(c) for c in keep])
    return df.groupBy(*key).agg(F.min(packed).alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in keep])


def unique_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) for keys that occur exactly once in ``df``; other keys are left out."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias(value))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
