"""The dictionary as a bundle of five DataFrames, and the raw registry tables stored as Parquet."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.sources.schemas import DICTIONARY_SCHEMAS, DUMP_COLUMNS, FEED_COLUMNS


@dataclass(frozen=True)
class Dictionary:
    """The five dictionary tables.  Jobs never mutate one; they return the next version."""

    concepts: DataFrame
    terminologicals: DataFrame
    languages: DataFrame
    organizations: DataFrame
    concept_types: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Dictionary":
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "concepts": self.concepts,
            "terminologicals": self.terminologicals,
            "languages": self.languages,
            "organizations": self.organizations,
            "concept_types": self.concept_types,
        }


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether ``path`` exists (as a folder, if asked) in whatever file system Spark finds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(place) and (not folder or system.getFileStatus(place).isDirectory())


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of one table: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    single = os.path.join(data_dir, f"{name}.parquet")
    return single if path_exists(spark, single) else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, name))


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Select the dictionary columns in their declared types and order."""
    schema = DICTIONARY_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """Scan the five dictionary tables under ``data_dir``."""
    return Dictionary(**{n: _conform(read_table(spark, data_dir, n), n) for n in DICTIONARY_SCHEMAS})


def read_dump_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry dump stored as Parquet (57 text columns, raw)."""
    df = read_table(spark, data_dir, "registry_dump")
    return df.select([F.col(c).cast("string") for c in DUMP_COLUMNS])


def read_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ID feed stored as Parquet (12 text columns, raw)."""
    df = read_table(spark, data_dir, "id_feed")
    return df.select([F.col(c).cast("string") for c in FEED_COLUMNS])
