"""Concept type suggestion: a naive Bayes model over the search words of concepts' entries.

Typed concepts teach the model: every search word of their terms and definitions counts toward
their type.  A concept without a type gets the type under which its own words are most likely:

    score(c, t) = log P(t) + sum over words w of c:  n(c, w) * log P(w | t)
    P(w | t)    = (count(w, t) + 1) / (total(t) + V)          (add-one smoothing, V = vocabulary)

Splitting log P(w | t) into log(count(w, t) + 1) and -log(total(t) + V) leaves a sparse part, over
the words a concept shares with a type (a join on the word), and a part that depends only on the
concept's word count.  So no concept is ever paired with every type: a type that shares no word
with the concept is judged by the best of the count-only scores, which is exact because a shared
word can only raise a type's score.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from termweave.functions.text import search_words
from termweave.operators.joins import bounded_broadcast
from termweave.plans.common import load
from termweave.sources.tables import Dictionary, read_table

# Classes whose text describes a concept.
LEARNING_CLASSES = ("term", "definition")


def concept_words(d: Dictionary) -> DataFrame:
    """(concept_id, word, n): how often each search word occurs in a concept's terms and definitions."""
    entries = d.terminologicals.where(
        F.col("terminology_class").isin(*LEARNING_CLASSES) & F.col("concept_id").isNotNull()
    )
    words = entries.select("concept_id", F.explode(search_words(F.col("content"))).alias("word"))
    return words.groupBy("concept_id", "word").agg(F.count(F.lit(1)).cast("long").alias("n"))


def _typed_concepts(d: Dictionary) -> DataFrame:
    types = d.concept_types.select(F.col("id").alias("concept_type_id"))
    return (
        d.concepts.where(F.col("concept_type_id").isNotNull())
        .select(F.col("id").alias("concept_id"), "concept_type_id")
        .join(types, "concept_type_id", "left_semi")
    )


def _type_parameters(typed: DataFrame, word_type: DataFrame) -> list[tuple[int, float, float]]:
    """(type, log prior, -log(total words + V)) per type that has training concepts.

    One row per concept type reaches the driver; concept types are a small dimension table.
    """
    vocabulary = word_type.select("word").distinct().count()
    priors = typed.groupBy("concept_type_id").agg(F.count(F.lit(1)).alias("concepts"))
    totals = word_type.groupBy("concept_type_id").agg(F.sum("count").alias("total"))
    rows = priors.join(totals, "concept_type_id", "left").collect()
    n_all = sum(int(r["concepts"]) for r in rows)
    return [
        (
            int(r["concept_type_id"]),
            math.log(int(r["concepts"]) / n_all),
            -math.log(int(r["total"] or 0) + max(vocabulary, 1)),
        )
        for r in rows
    ]


def suggest_types(d: Dictionary) -> DataFrame:
    """Suggested type of every concept without one.

    Columns: concept_id, concept_type_id, concept_type_name, log_score (the log of the joint
    likelihood of the concept's words and the type), word_count.  Ties go to the lowest type id.
    """
    spark = d.concepts.sparkSession
    words = concept_words(d)
    typed = _typed_concepts(d)
    word_type = (
        words.join(typed, "concept_id")
        .groupBy("concept_type_id", "word")
        .agg(F.sum("n").cast("long").alias("count"))
    )
    params = _type_parameters(typed, word_type)
    untyped = d.concepts.where(F.col("concept_type_id").isNull()).select(F.col("id").alias("concept_id"))
    if not params:
        return untyped.select(
            "concept_id",
            F.lit(None).cast("long").alias("concept_type_id"),
            F.lit(None).cast("string").alias("concept_type_name"),
            F.lit(None).cast("double").alias("log_score"),
            F.lit(0).cast("long").alias("word_count"),
        ).limit(0)

    own = words.join(untyped, "concept_id", "left_semi")
    counts = untyped.join(
        own.groupBy("concept_id").agg(F.sum("n").cast("long").alias("word_count")), "concept_id", "left"
    ).fillna(0, ["word_count"])

    # Best type judged on the word count alone (exact for every type sharing no word).
    def pick(score, type_id):
        return F.struct(score.alias("score"), F.lit(-type_id).alias("neg_type"))

    by_count = F.greatest(
        *[pick(F.lit(lp) + F.col("word_count") * F.lit(base), t) for t, lp, base in params]
    ) if len(params) > 1 else pick(F.lit(params[0][1]) + F.col("word_count") * F.lit(params[0][2]), params[0][0])
    dense = counts.select("concept_id", by_count.alias("best"))

    schema = StructType(
        [StructField("concept_type_id", LongType()), StructField("log_prior", DoubleType()), StructField("base", DoubleType())]
    )
    param_df = F.broadcast(spark.createDataFrame(params, schema))
    shared = (
        own.join(word_type, "word")
        .groupBy("concept_id", "concept_type_id")
        .agg(F.sum(F.col("n") * F.log(F.col("count") + 1)).alias("shared"))
    )
    sparse = (
        shared.join(param_df, "concept_type_id")
        .join(counts, "concept_id")
        .select(
            "concept_id",
            pick(
                F.col("log_prior") + F.col("word_count") * F.col("base") + F.col("shared"),
                F.col("concept_type_id"),
            ).alias("best"),
        )
    )
    best = dense.unionByName(sparse).groupBy("concept_id").agg(F.max("best").alias("best"))
    names = d.concept_types.select(F.col("id").alias("concept_type_id"), F.col("name").alias("concept_type_name"))
    return (
        best.join(counts, "concept_id")
        .select(
            "concept_id",
            (-F.col("best.neg_type")).cast("long").alias("concept_type_id"),
            F.col("best.score").alias("log_score"),
            "word_count",
        )
        .join(bounded_broadcast(names), "concept_type_id", "left")
        .select("concept_id", "concept_type_id", "concept_type_name", "log_score", "word_count")
    )


def concept_type_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested concept type for each concept that has none."""
    return suggest_types(load(spark, data_dir))


def suggestion_accuracy(d: Dictionary) -> DataFrame:
    """How often the suggestion is right, per concept type, for typed concepts that it doesn't learn from.

    Every typed concept whose id is divisible by 5 is held out: its type is hidden and then suggested.
    """
    typed = _typed_concepts(d).withColumn("held", F.col("concept_id") % 5 == 0)
    hidden = typed.where("held").select(F.col("concept_id").alias("id"), F.lit(True).alias("_hidden"))
    concepts = d.concepts.join(hidden, "id", "left")
    concepts = concepts.withColumn("concept_type_id", F.when(F.col("_hidden").isNull(), F.col("concept_type_id"))).select(d.concepts.columns)
    suggestions = suggest_types(d.with_tables(concepts=concepts)).select("concept_id", F.col("concept_type_id").alias("guess"))
    judged = typed.join(suggestions, "concept_id", "left").where("held")

    rows = lambda condition: F.count(F.when(condition, 1))
    own = typed.groupBy("concept_type_id").agg(rows(~F.col("held")).alias("learned_from"), rows(F.col("held")).alias("held_out"))
    given = judged.groupBy(F.col("guess").alias("concept_type_id")).agg(
        F.count(F.lit(1)).alias("suggested"), rows(F.col("guess") == F.col("concept_type_id")).alias("correct")
    )
    names = d.concept_types.select(F.col("id").alias("concept_type_id"), "name")
    counted = names.join(own, "concept_type_id", "left").join(given, "concept_type_id", "left").fillna(0, ["learned_from", "held_out", "suggested", "correct"])
    return counted.withColumn("accuracy", F.when(F.col("held_out") > 0, F.col("correct") / F.col("held_out")))


def concept_type_suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the type suggestion on the stored dictionary for learning types."""
    d = load(spark, data_dir)
    typed = {name: read_table(spark, data_dir, f"typed_{name}") for name in ("concepts", "terminologicals")}
    return suggestion_accuracy(d.with_tables(**typed))
