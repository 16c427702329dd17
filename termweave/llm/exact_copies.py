"""Exact duplicates, found by a stateful stream.

The stream keeps one state row per digest, on disk and without expiry: the digest, the largest document id seen with it (which
also says where the content is) and how many rows had it.  Where a digest is hit again, the full texts are
compared, so two different texts are never taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import read_documents, whole_text
from termweave.session import materialize, scratch_store

#: Streaming state in RocksDB, which holds more keys than an executor's memory.  Without preallocated files, of which every
#: partition's store would keep several megabytes however small its state is.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Files of the landing table that one batch of the stream reads.
FILES_PER_BATCH = 1000


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep the state of streams that start inside this block on disk; the session's own settings return afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def seen_digests(landing: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """(digest, keep_id, group_size) after streaming the written table ``landing`` (doc_id, digest) once.

    Each batch writes the state rows that it changed into a folder of its own, so a batch that is repeated after a failure
    replaces its rows; the last state of a digest is the one with the largest count.
    """
    spark = landing.sparkSession
    store = scratch_store(spark, "digests")
    schema = "digest binary, keep_id long, group_size long"

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/changes/batch={number}")

    with state_on_disk(spark):
        stream = (
            spark.readStream.schema(landing.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing.inputFiles()[0].rpartition("/")[0])
            .groupBy("digest")
            .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        )
        query = (
            stream.writeStream.outputMode("update").foreachBatch(save)
            .option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    changes = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{store}/changes")
    return changes.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_copies(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Group the rows of ``docs`` by identical text; of each group the row with the largest doc_id stays.

    Reads ``doc_id`` and ``text``, ignores other columns, and returns per row: doc_id, keep_id, group_size, kept and
    text_sha256.  Null counts as the empty text, and nothing is normalised.  Rows that repeat both the text and the doc_id are
    one document and all report ``kept``.  A missing doc_id is smaller than any other; a group without any keeps
    its rows.  An empty table gives an empty result.

    ``digest`` may be any function of the text: texts that share a digest but differ are told apart by their bytes.
    """
    spark, text = docs.sparkSession, whole_text()
    landing = materialize(docs.select(F.col("doc_id").cast("long"), digest(text).alias("digest"), F.sha2(text, 256).alias("text_sha256")))
    if not landing.inputFiles():
        return spark.createDataFrame([], "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string")
    state = materialize(seen_digests(landing.select("doc_id", "digest"), files_per_batch))

    hits = state.where("group_size > 1").select("digest")
    contents = (
        docs.select(F.col("doc_id").cast("long"), digest(text).alias("digest"), text.alias("text"))
        .join(hits, "digest", "left_semi")
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    checked = materialize(contents)
    once = state.where("group_size = 1").select("digest", "keep_id", "group_size")
    alone = landing.join(once, "digest")
    copies = landing.join(checked, ["digest", "text_sha256"])
    return alone.unionByName(copies).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read_documents(spark, data_dir))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: of identical texts one row stays, that with the largest doc_id."""
    named = docs.withColumn("_copy", F.concat_ws(" ", F.sha2(whole_text(), 256), F.col("doc_id").cast("string")))
    found = exact_copies(docs).withColumn("_copy", F.concat_ws(" ", "text_sha256", F.col("doc_id").cast("string")))
    rows = materialize(found.groupBy("_copy").agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept")))
    left = named.join(rows.where(~F.col("kept")), "_copy", "left_anti")
    if not rows.where("kept and rows > 1").isEmpty():
        left = left.dropDuplicates(["_copy"])
    return left.select(docs.columns)
