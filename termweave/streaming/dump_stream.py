"""Registry dump validation over a stream of dump files.

Two streaming queries read the same source:

- a *landing* query copies every row into a Parquet folder with Spark's file sink, whose commit
  log makes each file land exactly once, also across restarts;
- a *decision* query keeps, as streaming state, the per-``term_id`` summary of
  :func:`~termweave.sources.validate.dump_key_summary` (digests and number of its rows).  In update
  mode each micro-batch emits the keys it touched with their summary so far; these are written to
  ``decisions/batch_id=N``, replacing that folder if a batch is replayed after a failure.

A key whose copies all agree is accepted; once a differing copy arrives, even many batches later,
the key's next decision is a conflict and the earlier acceptance is retracted.  Reading the latest
decision per key together with the landed rows gives exactly the accepted rows and quarantine of
the batch validator over everything that arrived.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from termweave.session import materialize, scratch_store
from termweave.sources.publish import ensure_table
from termweave.sources.schemas import DUMP_COLUMNS, DUMP_SCHEMA
from termweave.sources.tables import path_exists, table_path
from termweave.sources.validate import classify_dump, dump_key_summary

DECISION_SCHEMA = StructType(
    [
        StructField("term_id", DUMP_SCHEMA["term_id"].dataType),
        StructField("lo", BinaryType()),
        StructField("hi", BinaryType()),
        StructField("copies", LongType()),
        StructField("batch_id", LongType()),
    ]
)


@dataclass(frozen=True)
class DumpStreamState:
    """Folders of one streaming validation: landed rows, per-batch decisions and checkpoints."""

    root: str

    @property
    def landing(self) -> str:
        return os.path.join(self.root, "landing")

    @property
    def decisions(self) -> str:
        return os.path.join(self.root, "decisions")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)


def stream_reader(spark: SparkSession, schema: StructType, files_per_trigger: int | None, file_glob: str | None):
    """A Parquet stream reader with a fixed schema, batch size in files and an optional file filter."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file filter) that streams table ``name`` stored under ``data_dir`` as a file or as a folder of files."""
    path = table_path(spark, data_dir, name)
    if not path_exists(spark, path, folder=True):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def _write_decisions(state: DumpStreamState):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("term_id", "lo", "hi", "copies").withColumn("batch_id", F.lit(batch_id).cast("long"))
        out.write.mode("overwrite").parquet(os.path.join(state.decisions, f"batch_id={batch_id}"))

    return write


def run_dump_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DumpStreamState:
    """Validate every dump file available under ``source``, resuming from ``state_root`` if it was run before.

    ``source`` is a folder; ``file_glob`` restricts the files read from it.

    Runs both queries with an available-now trigger: they process what has arrived, in micro-batches
    of ``files_per_trigger`` files, and stop.  Running again with the same ``state_root`` after more
    files arrived processes only the new files.
    """
    state = DumpStreamState(state_root)
    rows = stream_reader(spark, DUMP_SCHEMA, files_per_trigger, file_glob).parquet(source).select(DUMP_COLUMNS)

    # An empty decision batch gives the folder its schema before any key arrives.
    empty = os.path.join(state.decisions, "batch_id=-1")
    ensure_table(spark, empty, StructType([f for f in DECISION_SCHEMA.fields if f.name != "batch_id"]))

    landing = (
        rows.writeStream.format("parquet")
        .option("path", state.landing)
        .option("checkpointLocation", state.checkpoint("landing"))
        .trigger(availableNow=True)
        .start()
    )
    decisions = (
        dump_key_summary(rows)
        .writeStream.outputMode("update")
        .foreachBatch(_write_decisions(state))
        .option("checkpointLocation", state.checkpoint("decisions"))
        .trigger(availableNow=True)
        .start()
    )
    landing.awaitTermination()
    decisions.awaitTermination()
    return state


def landed_rows(spark: SparkSession, state: DumpStreamState) -> DataFrame:
    return spark.read.schema(DUMP_SCHEMA).parquet(state.landing)


def decision_log(spark: SparkSession, state: DumpStreamState) -> DataFrame:
    """Every decision written so far: (term_id, lo, hi, copies, batch_id)."""
    return spark.read.schema(DECISION_SCHEMA).parquet(state.decisions)


def latest_decisions(spark: SparkSession, state: DumpStreamState) -> DataFrame:
    """The summary of each key as of the last batch that touched it."""
    log = decision_log(spark, state)
    return log.groupBy("term_id").agg(F.max_by(F.struct("lo", "hi", "copies"), "batch_id").alias("d")).select("term_id", "d.*")


def stream_validation(spark: SparkSession, state: DumpStreamState) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) over every row that has arrived, equal to the batch validator's."""
    return classify_dump(landed_rows(spark, state), latest_decisions(spark, state), materialize)


def write_quarantine(spark: SparkSession, state: DumpStreamState) -> DataFrame:
    """Write the current quarantine (rows and reasons) to the state folder and return it."""
    _, quarantined = stream_validation(spark, state)
    quarantined.write.mode("overwrite").parquet(state.quarantine)
    return spark.read.parquet(state.quarantine)


def dump_stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored dump through the validator; write the quarantine and return the accepted rows."""
    folder, file_glob = table_stream_source(spark, data_dir, "registry_dump")
    state = run_dump_stream(spark, folder, scratch_store(spark, "dump-stream"), file_glob=file_glob)
    write_quarantine(spark, state)
    accepted, _ = stream_validation(spark, state)
    return accepted.select("term_id", "concept_id", "language_id", "term_content", "concept_is_deprecated")
