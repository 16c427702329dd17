"""Publishing a job's tables: write to a fresh run folder, then make it visible in one step.

Layout under a store root (any folder the cluster shares, e.g. on HDFS or an object store)::

    <root>/runs/<run_id>/<table>/      one Parquet folder per written table
    <root>/published/                  one small row per version: which run's tables readers get from then on
    <root>/run_log/                    the permanent run log (append only)

A run writes every table into its own folder.  Readers only follow the newest version, so a run that stops part-way is
invisible and uses up no version number.  Rerunning it writes its unpublished folder anew (a job is a pure function of
its inputs, so the redo inserts nothing twice), and a run that is already published is not written again.  Going back
to an earlier version is one more row in ``published``, which points all tables back together.  One writer at a time
is assumed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from termweave.session import temporary_cuts
from termweave.sources.schemas import DICTIONARY_SCHEMAS
from termweave.sources.tables import Dictionary, path_exists

PUBLISHED_SCHEMA = "version long, run_id string, job string, run_ts timestamp_ntz, counts array<struct<metric: string, value: long>>"

RUN_LOG_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("date_log", TimestampNTZType()),
        StructField("message_log", StringType()),
        StructField("run_id", StringType()),
    ]
)


class RunStopped(RuntimeError):
    """Raised by a run told to stop part-way (used to exercise resuming)."""


@dataclass(frozen=True)
class JobTables:
    """What a job publishes: its tables, written in this order, and its (metric, value) counts."""

    tables: dict[str, DataFrame]
    counts: DataFrame


def run_id_for(job: str, run_ts: dt.datetime) -> str:
    """A run's folder name: the job and its audit time, so a rerun of the same run finds it."""
    return f"{job}-{run_ts:%Y%m%dT%H%M%S%f}"


def run_dir(root: str, run_id: str) -> str:
    return os.path.join(root, "runs", run_id)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every version with its run, job, run time and counts; empty when nothing was published yet."""
    return _read_or_empty(spark, os.path.join(root, "published"), PUBLISHED_SCHEMA)


def current_version(spark: SparkSession, root: str) -> Row | None:
    """The version that readers get now, or None."""
    return published_runs(spark, root).orderBy(F.col("version").desc()).first()


def is_published(spark: SparkSession, root: str, run_id: str) -> bool:
    return not published_runs(spark, root).where(F.col("run_id") == run_id).isEmpty()


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists; return the table."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _add_version(spark: SparkSession, root: str, run_id: str, job: str, run_ts: dt.datetime, counts: list[tuple[str, int]]) -> int:
    """Point readers to a run whose tables are all written."""
    current = current_version(spark, root)
    version = 1 if current is None else current.version + 1
    row = spark.createDataFrame([(version, run_id, job, run_ts, sorted(counts))], PUBLISHED_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(os.path.join(root, "published"))
    return version


def publish_run(
    spark: SparkSession,
    root: str,
    job: str,
    run_ts: dt.datetime,
    compute: Callable[[], JobTables],
    stop_after_tables: int | None = None,
) -> str:
    """Compute a job's tables, write them all, make them visible together and log their counts once.

    A run of ``job`` at ``run_ts`` that is already published is neither computed nor logged again.  ``stop_after_tables``
    stops the run after that many table writes, before publishing.  Returns the run id.
    """
    run_id = run_id_for(job, run_ts)
    if not is_published(spark, root, run_id):
        with temporary_cuts():
            done = compute()
            for i, (name, df) in enumerate(done.tables.items(), start=1):
                df.write.mode("overwrite").parquet(os.path.join(run_dir(root, run_id), name))
                if stop_after_tables is not None and i >= stop_after_tables:
                    raise RunStopped(f"stopped after {i} table writes")
            # a handful of rows: one for each count of the job
            counts = [(row.metric, int(row.value)) for row in done.counts.collect()]
        _add_version(spark, root, run_id, job, run_ts, counts)
    _append_run_log(spark, root, run_id)
    return run_id


def restore_version(spark: SparkSession, root: str, version: int, run_ts: dt.datetime) -> int:
    """Take readers back to the tables of an earlier version, all together, and return the version they get now.

    Nothing is copied and no version is lost: a new version points to the earlier run.  If readers have that run's tables already,
    nothing changes.
    """
    wanted = published_runs(spark, root).where(F.col("version") == version).first()
    if wanted is None:
        raise ValueError(f"there is no version {version}")
    current = current_version(spark, root)
    if current.run_id == wanted.run_id:
        return current.version
    return _add_version(spark, root, wanted.run_id, "restore", run_ts, [("restored_version", version)])


def read_run_table(spark: SparkSession, root: str, run_id: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(run_dir(root, run_id), name))


def read_current_dictionary(spark: SparkSession, root: str) -> tuple[int, Dictionary]:
    """The version that readers get now and its five tables."""
    current = current_version(spark, root)
    if current is None:
        raise ValueError(f"nothing is published under {root}")
    return current.version, Dictionary(**{n: read_run_table(spark, root, current.run_id, n) for n in DICTIONARY_SCHEMAS})


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, os.path.join(root, "run_log"), RUN_LOG_SCHEMA)


def _append_run_log(spark: SparkSession, root: str, run_id: str) -> None:
    """Append a published run's counts as ``'<metric>: <value>'`` messages, unless the log has them already.

    Ids continue above the highest logged id.
    """
    log = read_run_log(spark, root)
    if not log.where(F.col("run_id") == run_id).isEmpty():
        return
    run = published_runs(spark, root).where((F.col("run_id") == run_id) & (F.col("job") != "restore")).first()
    top = log.agg(F.max("id")).first()[0] or 0
    messages = [(top + i, run.run_ts, f"{c.metric}: {c.value}", run_id) for i, c in enumerate(run.counts, start=1)]
    if messages:
        spark.createDataFrame(messages, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "run_log"))
