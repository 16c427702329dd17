"""Contiguous shards of nearly equal bytes, from prefix sums over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.running_totals import running_totals
from termweave.llm.tables import read_documents, whole_text
from termweave.session import materialize

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Cut the documents into ``shards`` contiguous runs whose byte sizes are as equal as whole rows allow.

    The order is that of a hash of the text, so equal texts stand together and every shard is a fair mix of the
    corpus.  A row goes to the shard in whose equal share of all bytes its middle byte lies; each shard is
    therefore at most half a row off on either side.

    Reads ``doc_id`` and ``text``, ignores other columns, and returns per row: doc_id, size (UTF-8 bytes of the text plus
    ``ROW_BYTES``), text_crc32, shard and slot (place in the shard, gapless from 0).  A null text counts as empty.
    Repeated rows each take a place of their own.  An empty table gives an empty result.
    """
    text = whole_text()
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("_order"),
            F.lit(1).cast("long").alias("_one"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    placed = running_totals(rows, [], "_order", ["text_crc32", "doc_id"], {"_before": "size", "_place": "_one"})
    numbered = materialize(placed.withColumn("shard", F.expr(f"cast((2 * _before + size) * {shards} div {2 * total} as int)")))
    first = numbered.groupBy("shard").agg(F.min("_place").alias("_first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_place") - F.col("_first")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return balanced_shards(read_documents(spark, data_dir), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
