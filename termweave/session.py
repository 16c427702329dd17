"""Spark session settings and lineage cuts shared by all jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Default audit stamps.  Every job takes them as parameters; the defaults only make runs repeatable.
RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0)
RUN_DATE = dt.date(2026, 7, 1)

T = TypeVar("T")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "termweave") -> SparkSession:
    """A session with the settings the jobs are written for: AQE with skew-join splitting, UTC, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="termweave-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


#: The folder of each lineage cut that is still in use.
_cuts: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Lineage cuts that end with the innermost :func:`temporary_cuts` block.
_block: ContextVar[list[DataFrame] | None] = ContextVar("block", default=None)


def discard(cut: DataFrame) -> None:
    """Delete the rows that :func:`materialize` wrote; neither ``cut`` nor anything made from it can be read afterwards."""
    folder = _cuts.pop(cut, None)
    if folder is not None:
        spark = cut.sparkSession
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def temporary_cuts() -> Iterator[None]:
    """Discard the lineage cuts written inside the block as soon as it ends.

    For blocks that write what they compute elsewhere.
    """
    cuts: list[DataFrame] = []
    outer = _block.set(cuts)
    try:
        yield
    finally:
        _block.reset(outer)
        for cut in cuts:
            discard(cut)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable storage and cut its lineage.

    The rows are written as Parquet into a fresh folder under the shared checkpoint location and
    read back: one job, columnar and compressed, and the re-read table gives adaptive execution
    its real size.  A lost executor never forces the plan before it to run again.  Used where
    surrogate keys are assigned (they must not be recomputed differently) and where one
    intermediate result feeds several later steps.
    """
    spark = df.sparkSession
    folder = os.path.join(checkpoint_dir(spark), f"cut-{uuid.uuid4().hex}")
    df.write.parquet(folder, compression="zstd")
    cut = spark.read.schema(df.schema).parquet(folder)
    _cuts[cut] = folder
    if (block := _block.get()) is not None:
        block.append(cut)
    return cut


def side_by_side(*jobs: Callable[[], T]) -> list[T]:
    """Run jobs that don't need each other's results at the same time, and return their results in order.

    Small jobs leave most of a cluster idle; Spark schedules those of several threads together.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(SparkSession.active())(partial(copy_context().run, job))) for job in jobs]
        return [job.result() for job in running]


def scratch_store(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job's published tables, inside the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
