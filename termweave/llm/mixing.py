"""Mixing sources to target weights along a time-varying curriculum.

Training time runs from 0 to 1.  Each source has a weight schedule over that time; its integral, scaled to the
source's target, is the number of words that the mix has asked from the source by then.  Inverting that demand
turns a document's place among its source's words into the time at which the mix reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.running_totals import running_totals
from termweave.llm.tables import read_documents, whole_text
from termweave.session import materialize

#: Weights by the source's place in code point order, repeating; a missing source comes last.
WEIGHTS = (1, 2, 3)
#: A source is read at most so many times.
MOST_PASSES = 3
#: Slope of the weight schedules: a source's weight runs linearly from 1 - slope to 1 + slope times its mean,
#: rising for the heaviest sources, falling for the lightest and constant halfway.
SLOPE = 0.5


def source_targets(sizes: DataFrame, total: Column) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size): shares of ``total`` by weight, none above its cap.

    When sources are filled in the order of cap per weight, the level at which the rest share by weight is highest
    just when every source that can't reach it is full; so the level is a maximum over prefix sums.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    earlier, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        sizes.withColumn("_place", F.row_number().over(ranked) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("_place") % len(WEIGHTS) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * MOST_PASSES)
        .withColumn("_ratio", F.col("_cap") / F.col("weight"))
        .withColumn("_level", (total - F.coalesce(F.sum("_cap").over(earlier), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("_level", F.max("_level").over(Window.partitionBy()))
    )
    slope = SLOPE * (F.col("weight") - (min(WEIGHTS) + max(WEIGHTS)) / 2) / ((max(WEIGHTS) - min(WEIGHTS)) / 2)
    return levels.select(
        "source", "source_size", "weight", slope.alias("slope"),
        F.least(F.col("_level") * F.col("weight"), F.col("_cap").cast("double")).alias("target"),
    )


def training_time(share: Column, slope: Column) -> Column:
    """When a source with a linear schedule has given ``share`` of its target.

    The integral of 1 - s + 2 s t is (1 - s) t + s t²; this is its inverse, in the form that also holds for s = 0.
    """
    return 2 * share / ((1 - slope) + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))


def mix(docs: DataFrame) -> DataFrame:
    """Choose how many words the mix takes from each document, and when.

    Reads ``doc_id``, ``source`` and ``text``, ignores other columns, and returns per row: doc_id, size (words, runs without
    ASCII white space), source_size, target, taken, copies, position and positions.  Within a source the documents follow a hash
    of their id.  The mix reads the source in that order, from the start again when it ends, until the target is
    reached; so it takes every document as often as it passes it, and of the last one just the words still
    missing.  ``copies`` is ``taken`` in whole documents (rounded; 1 for a text without words), ``position`` the training time
    of the first reading (null if it takes none), ``positions`` that of each copy.  Rows come sorted by position.

    Null texts have no words; a null source is a source of its own, after all others.  Equal rows take neighbouring
    places.  An empty table gives an empty result.
    """
    size = F.regexp_count(whole_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, F.sum("source_size").over(Window.partitionBy()))
    ordered = running_totals(
        rows.withColumn("_order", F.xxhash64("doc_id")), ["source"], "_order", ["doc_id", "size"], {"_before": "size"}
    )
    rest = F.round("target").cast("long") - F.col("source_size") * F.col("_passes")
    taken = F.col("size") * F.col("_passes") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))

    def time(reading: Column) -> Column:
        """When the mix comes to the document after so many whole passes over its source."""
        words = reading * F.col("source_size") + F.col("_before")
        return training_time(F.when(F.col("target") > 0, F.least(F.lit(1.0), words / F.col("target"))).otherwise(0.0), F.col("slope"))

    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), time)
    return (
        ordered.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.doc_id", "size", "source_size", "target", "slope", "_before")
        .withColumn("_passes", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("taken", taken.cast("long"))
        .withColumn("copies", F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int"))
        .withColumn("position", F.when(F.col("taken") > 0, time(F.lit(0))))
        .withColumn("positions", F.when(F.col("copies") > 0, times).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "position", "positions")
        .orderBy("position", "doc_id")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: words taken from each, and the training time of each."""
    return mix(read_documents(spark, data_dir))


def mixed_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: every document as often as the mix reads it, in training order; those it never reaches go.

    Rows that share a doc_id follow the one of them that the mix reads most.  A row without doc_id stays once, at a time given by a
    hash of its text.
    """
    most = mix(docs).where("doc_id is not null").groupBy("doc_id").agg(F.max(F.struct("copies", "positions")).alias("_most"))
    named = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("_row"), F.col("doc_id").alias("_id"))
    joined = named.join(most.withColumnRenamed("doc_id", "_id"), "_id", "left")
    anywhere = F.pmod(F.xxhash64("_row.text"), F.lit(1 << 30)) / (1 << 30)
    times = F.explode(F.coalesce("_most.positions", F.array(anywhere))).alias("_time")
    return joined.select("_row", "_id", times).orderBy("_time", "_id").select("_row.*")
