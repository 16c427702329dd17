"""ID backfill from a feed that arrives as a stream of files.

Each micro-batch of feed rows is written, with a list of the rows that break a declared length (they still
take part) and its not-found items, to ``<folder>/batch_id=N``; a replayed
batch replaces its own folders, and the stream's checkpoint records which files each batch read, so
a restart neither loses nor repeats rows.  Whether a feed item is found only depends on the item and
the dictionary as given, so the not-found list grows batch by batch and never has to be revised.

Which feed row wins an entry depends on every row (the lowest registry ID over all of them), and a
concept is claimed only after its entries are, so the claims are computed once, when the stream
has delivered everything available: the batch backfill runs over all landed rows and its tables are
published in one step.  The result therefore equals a batch backfill of the whole feed, whatever
the arrival order and batch sizes.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.plans.backfill import NOT_FOUND_TABLE, backfill_ids, not_found, not_found_rows, split
from termweave.plans.common import load
from termweave.session import RUN_TS, scratch_store
from termweave.sources.publish import JobTables, publish_run, read_run_table
from termweave.sources.schemas import FEED_COLUMNS, FEED_SCHEMA
from termweave.sources.tables import Dictionary
from termweave.sources.validate import feed_row_reason
from termweave.streaming.dump_stream import stream_reader, table_stream_source

NOT_FOUND_COLUMNS = ["terminology_class", "ext_id", "content", "created_at", "updated_at"]


@dataclass(frozen=True)
class FeedStreamState:
    """Folders of one streamed backfill: landed feed rows, quarantine, not-found items, checkpoint."""

    root: str

    def folder(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "feed")


def _apply_batch(d: Dictionary, state: FeedStreamState, run_ts: dt.datetime):
    def apply(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("reason", feed_row_reason())
        part = f"batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(os.path.join(state.folder("landing"), part))
        flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            os.path.join(state.folder("quarantine"), part)
        )
        missing = not_found_rows(not_found(split(batch, d.concepts), d), run_ts).select(NOT_FOUND_COLUMNS)
        missing.write.mode("overwrite").parquet(os.path.join(state.folder("not_found"), part))

    return apply


def run_feed_stream(
    spark: SparkSession,
    d: Dictionary,
    source: str,
    state_root: str,
    run_ts: dt.datetime = RUN_TS,
    files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> FeedStreamState:
    """Take in every feed file available under ``source`` (resuming from ``state_root``) and stop."""
    state = FeedStreamState(state_root)
    rows = stream_reader(spark, FEED_SCHEMA, files_per_trigger, file_glob).parquet(source).select(FEED_COLUMNS)
    query = (
        rows.writeStream.foreachBatch(_apply_batch(d, state, run_ts))
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def landed_feed(spark: SparkSession, state: FeedStreamState) -> DataFrame:
    """Feed rows of every batch so far (repeats kept)."""
    return spark.read.schema(FEED_SCHEMA).parquet(state.folder("landing")).select(FEED_COLUMNS)


def streamed_not_found(spark: SparkSession, state: FeedStreamState) -> DataFrame:
    return spark.read.parquet(state.folder("not_found")).select(NOT_FOUND_COLUMNS)


def publish_feed_stream(
    spark: SparkSession, d: Dictionary, state: FeedStreamState, store: str, run_ts: dt.datetime = RUN_TS
) -> str:
    """Run the backfill over everything landed and publish the tables and the not-found list together; returns the run id."""

    def compute() -> JobTables:
        result = backfill_ids(d, landed_feed(spark, state), run_ts)
        return JobTables({NOT_FOUND_TABLE: streamed_not_found(spark, state)} | result.dictionary.tables(), result.metrics())

    return publish_run(spark, store, "feed_stream_backfill", run_ts, compute)


def feed_stream_backfill(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stream the stored feed into a backfill and return the published entries' changed columns."""
    d = load(spark, data_dir)
    folder, file_glob = table_stream_source(spark, data_dir, "id_feed")
    root = scratch_store(spark, "feed-stream")
    state = run_feed_stream(spark, d, folder, os.path.join(root, "state"), run_ts, file_glob=file_glob)
    store = os.path.join(root, "store")
    run_id = publish_feed_stream(spark, d, state, store, run_ts)
    return read_run_table(spark, store, run_id, "terminologicals").select("id", "ext_id", "organization_id", "is_deprecated", "updated_at")
