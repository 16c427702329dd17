"""Which dump rows readers saw accepted before a later delivery took them back.

A dump arrives in numbered deliveries, each in its folder ``batch=N``.  For every distinct row the stream keeps the first
delivery that had it; that number is the smallest one seen, so neither the sequence of files nor restarts change it.  Each micro-batch
writes what it learned beside the ones before.  A term ID is accepted with its first delivery if that brings a single, valid
row, and is quarantined from the first delivery that brings a differing one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from termweave.sources.publish import ensure_table
from termweave.sources.schemas import DUMP_COLUMNS, DUMP_SCHEMA
from termweave.sources.validate import dump_row_reason, row_digest
from termweave.streaming.dump_stream import stream_reader

DELIVERY_SCHEMA = StructType([*DUMP_SCHEMA.fields, StructField("batch", LongType())])
ARRIVALS = "term_id string, row binary, valid boolean, first_batch long"


def take_deliveries(spark: SparkSession, source: str, state_root: str, files_per_trigger: int | None = None) -> None:
    """Take in every delivery under ``source`` that this ``state_root`` hasn't seen yet, and stop."""
    arrivals = os.path.join(state_root, "arrivals")
    ensure_table(spark, os.path.join(arrivals, "micro_batch=-1"), ARRIVALS)

    def write(batch: DataFrame, number: int) -> None:
        # a micro-batch that runs again replaces its own folder
        batch.write.mode("overwrite").parquet(os.path.join(arrivals, f"micro_batch={number}"))

    rows = stream_reader(spark, DELIVERY_SCHEMA, files_per_trigger, None).parquet(source)
    keyed = rows.where(F.col("term_id").isNotNull()).select(
        "term_id", row_digest(DUMP_COLUMNS).alias("row"), dump_row_reason().isNull().alias("valid"), "batch"
    )
    first = keyed.groupBy("term_id", "row", "valid").agg(F.min("batch").alias("first_batch"))
    query = first.writeStream.outputMode("update").foreachBatch(write)
    query.option("checkpointLocation", os.path.join(state_root, "checkpoint")).trigger(availableNow=True).start().awaitTermination()


def retracted_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """(term_id, accepted_batch, quarantined_batch) of the term IDs accepted at first and quarantined later."""
    arrivals = spark.read.schema(ARRIVALS).parquet(os.path.join(state_root, "arrivals"))
    rows = arrivals.groupBy("term_id", "row", "valid").agg(F.min("first_batch").alias("batch"))
    # one row per term ID and delivery, however many rows the delivery had for it
    deliveries = rows.groupBy("term_id", "batch").agg((F.count(F.lit(1)) == 1).alias("single"), F.bool_and("valid").alias("valid"))
    in_turn = Window.partitionBy("term_id").orderBy("batch")
    following = deliveries.withColumns({"turn": F.row_number().over(in_turn), "next": F.lead("batch").over(in_turn)})
    retracted = following.where((F.col("turn") == 1) & F.col("single") & F.col("valid") & F.col("next").isNotNull())
    return retracted.select("term_id", F.col("batch").alias("accepted_batch"), F.col("next").alias("quarantined_batch"))
