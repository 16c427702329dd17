"""Helpers shared by the job modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.session import materialize
from termweave.sources.schemas import USED_DUMP_COLUMNS
from termweave.sources.tables import Dictionary, read_dictionary, read_dump_table, read_feed_table
from termweave.sources.validate import validate_dump


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp without time zone, the same wall-clock time in every session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def accepted_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The used columns of the dump rows that pass the load checks."""
    return validate_dump(read_dump_table(spark, data_dir), USED_DUMP_COLUMNS, cut=materialize)[0]


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed rows as stored, over-long values and repeats included; only the load check sorts rows out."""
    return read_feed_table(spark, data_dir)


def load(spark: SparkSession, data_dir: str) -> Dictionary:
    return read_dictionary(spark, data_dir)


def count_rows(name: str, df: DataFrame) -> DataFrame:
    """A one-row (metric, value) DataFrame counting ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
