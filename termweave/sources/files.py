"""Registry files as delivered: headerless positional CSV for the dump, CSV with a header for the feed.

CSV conventions of the exporting database: an unquoted empty field is null, ``""`` is the empty
string, quotes are doubled and quoted fields may span lines.  A multi-line CSV file cannot be
split, so large dumps should arrive as many files; convert them to Parquet once with
``convert_to_parquet`` and run the jobs on the Parquet copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.sources.schemas import DUMP_SCHEMA, FEED_SCHEMA

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # No text is read as null except an unquoted empty field.
    "nullValue": "\u0001",
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_dump_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a registry dump by position with the fixed 57-column text schema."""
    return spark.read.schema(DUMP_SCHEMA).options(header="false", **_CSV_OPTIONS).csv(paths)


def read_feed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read an ID feed; its header line is skipped, not matched, and the fixed schema applies."""
    return (
        spark.read.schema(FEED_SCHEMA)
        .options(header="true", enforceSchema="true", **_CSV_OPTIONS)
        .csv(paths)
    )


def convert_to_parquet(df: DataFrame, path: str) -> None:
    """Write a freshly read registry file as Parquet, replacing a previous copy at ``path``."""
    df.write.mode("overwrite").parquet(path)
