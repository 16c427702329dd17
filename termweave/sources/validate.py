"""Load-time checks of the registry files: keys, declared lengths and flag spellings.

Rows are never silently dropped: each input row ends up accepted or quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.flags import strict_flag_valid
from termweave.operators.joins import bounded_broadcast
from termweave.sources.schemas import (
    DUMP_COLUMNS,
    DUMP_KEY_MAX_LEN,
    FEED_COLUMNS,
    FEED_LIMITED_COLUMNS,
    FEED_MAX_LEN,
)

# DuckDB SQL stating which dump rows the load check accepts, as a common table expression named
# accepted_dump over the raw registry_dump table (57 text columns).
ACCEPTED_DUMP_CTE = """
accepted_dump AS (
    WITH distinct_rows AS (SELECT DISTINCT * FROM registry_dump WHERE term_id IS NOT NULL),
    single_keys AS (SELECT term_id FROM distinct_rows GROUP BY term_id HAVING count(*) = 1)
    SELECT d.* FROM distinct_rows d JOIN single_keys USING (term_id)
    WHERE NOT (coalesce(length(d.term_id) > 100, false) OR coalesce(length(d.concept_id) > 100, false)
               OR coalesce(length(d.language_id) > 100, false) OR coalesce(length(d.language_code) > 100, false)
               OR coalesce(length(d.country_code) > 100, false) OR coalesce(length(d.language_name) > 100, false))
      AND (d.concept_is_deprecated IS NULL OR lower(trim(d.concept_is_deprecated)) IN
           ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1', 'f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0'))
)"""

# DuckDB SQL: all feed rows, as the jobs read them.
FEED_ROWS_CTE = "feed_rows AS (SELECT * FROM id_feed)"

# DuckDB SQL stating which feed rows the load check accepts (accepted_feed over id_feed).
ACCEPTED_FEED_CTE = """
accepted_feed AS (
    SELECT * FROM id_feed
    WHERE NOT (coalesce(length(ext_concept_id) > 50, false) OR coalesce(length(ext_term_id) > 50, false)
               OR coalesce(length(ext_definition_id) > 50, false) OR coalesce(length(ext_abbreviation_id) > 50, false)
               OR coalesce(length(ext_language_id) > 50, false) OR coalesce(length(language_name) > 50, false)
               OR coalesce(length(ext_organization_id) > 50, false))
)"""

# Quarantine reasons of a dump row, in the order they are tested.
DUMP_REASONS = ("null_key", "duplicate_key", "too_long", "bad_flag")


def dump_row_reason(prefix: str = "") -> F.Column:
    """Per-row quarantine reason of a dump row (``too_long``, ``bad_flag``) or null.

    ``prefix`` addresses the columns inside a struct, for example ``"lo."``.
    """
    too_long = None
    for c in DUMP_COLUMNS[:6]:
        cond = F.coalesce(F.length(F.col(prefix + c)) > DUMP_KEY_MAX_LEN, F.lit(False))
        too_long = cond if too_long is None else (too_long | cond)
    return F.when(too_long, F.lit("too_long")).when(
        ~strict_flag_valid(F.col(prefix + "concept_is_deprecated")), F.lit("bad_flag")
    )


def row_digest(columns: list[str]) -> Column:
    """32 bytes that differ when any of ``columns`` does; null and the empty string are different values."""
    sized = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def dump_key_summary(rows: DataFrame) -> DataFrame:
    """Per non-null ``term_id``: the smallest (``lo``) and largest (``hi``) digest of its whole rows, and how many ``copies`` there are.

    The key's rows are all exact copies exactly when ``lo`` equals ``hi``.  A few bytes a key are all that a stream has to keep.
    """
    keyed = rows.where(F.col("term_id").isNotNull()).select("term_id", row_digest(DUMP_COLUMNS).alias("row"))
    return keyed.groupBy("term_id").agg(F.min("row").alias("lo"), F.max("row").alias("hi"), F.count(F.lit(1)).alias("copies"))


def sort_out(raw: DataFrame, repeated: DataFrame, conflicted: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split dump rows into (accepted, quarantined), given the keys that come up more than once and those with differing rows."""
    keyed = raw.where(F.col("term_id").isNotNull())
    needed = [c for c in DUMP_COLUMNS if c in {*keep, *DUMP_COLUMNS[:6], "concept_is_deprecated"}]
    once = keyed.select(needed).join(repeated, "term_id", "left_anti")
    copies = keyed.select(needed).join(repeated, "term_id", "left_semi").join(conflicted, "term_id", "left_anti").distinct()
    accepted = once.unionByName(copies).where(dump_row_reason().isNull()).select(keep)
    marked = raw.join(conflicted.withColumn("_conflicted", F.lit(True)), "term_id", "left")
    reason = F.when(F.col("term_id").isNull(), "null_key").when(F.col("_conflicted"), "duplicate_key").otherwise(dump_row_reason())
    quarantined = marked.select(*DUMP_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()
    return accepted, quarantined


def classify_dump(raw: DataFrame, per_key: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split dump rows into (accepted, quarantined) given their per-key summary.

    ``per_key`` is :func:`dump_key_summary` of ``raw`` (however it was accumulated); ``cut`` stores its repeated keys.
    """
    several = cut(per_key.where(F.col("copies") > 1).select("term_id", (F.col("lo") != F.col("hi")).alias("differ")))
    return sort_out(
        raw.select(DUMP_COLUMNS), bounded_broadcast(several.select("term_id")), bounded_broadcast(several.where("differ").select("term_id")), DUMP_COLUMNS
    )


def validate_dump(
    raw: DataFrame, keep: list[str] = DUMP_COLUMNS, cut: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a raw dump into (accepted, quarantined).

    Accepted, with the columns ``keep``: one row per distinct ``term_id`` whose rows are all exact copies, with no over-long
    key column and a readable concept flag.  Quarantined, with all columns: the distinct offending rows plus a
    ``reason`` column (first of null_key, duplicate_key, too_long, bad_flag).

    Keys are counted first, and only the rows whose key comes up again are compared as whole rows, by their digests, so
    all other rows pass without a shuffle.  Copies collapse in hash aggregations, combined map-side, so a row repeated very
    often costs one row after the first stage.  ``cut`` (for example a lineage cut) is applied to the repeated and to the
    conflicting keys, so that both are computed once.
    """
    raw = raw.select(DUMP_COLUMNS)

    def keys_with_several(rows: DataFrame) -> DataFrame:
        keys = rows.groupBy("term_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("term_id")
        return keys if cut is None else bounded_broadcast(cut(keys))

    repeated = keys_with_several(raw.where(F.col("term_id").isNotNull()))
    rows = raw.join(repeated, "term_id", "left_semi").select("term_id", row_digest(DUMP_COLUMNS).alias("row")).distinct()
    return sort_out(raw, repeated, keys_with_several(rows), keep)


def feed_row_reason() -> F.Column:
    """``too_long`` when an ID or language column of a feed row exceeds its declared length, else null."""
    too_long = None
    for c in FEED_LIMITED_COLUMNS:
        cond = F.coalesce(F.length(F.col(c)) > FEED_MAX_LEN, F.lit(False))
        too_long = cond if too_long is None else (too_long | cond)
    return F.when(too_long, F.lit("too_long"))


def validate_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw ID feed into (accepted, quarantined), repeats kept.

    A row is quarantined (reason ``too_long``) when an ID or language column exceeds 50 characters.
    Both outputs carry ``row_count``: how many identical copies of the row the input holds.
    """
    raw = raw.select(FEED_COLUMNS)
    # Count copies with map-side combining, then attach the count to every copy; the join on the
    # whole row lets adaptive execution split a very frequent row across tasks.
    rows = raw.withColumn("_row", F.struct(*[F.col(c) for c in FEED_COLUMNS]))
    copies = rows.groupBy("_row").agg(F.count(F.lit(1)).alias("row_count"))
    counted = rows.join(copies, "_row").drop("_row")
    flagged = counted.withColumn("reason", feed_row_reason())
    accepted = flagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = flagged.where(F.col("reason").isNotNull())
    return accepted, quarantined
