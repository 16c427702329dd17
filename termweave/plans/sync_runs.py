"""What a dump sync changed, and what repeated syncs with the same dump do.

``change_set`` compares each dictionary table before and after a run by surrogate id: a row whose
id is new was inserted, a row whose values differ was updated (rows are never deleted).  It is
one left join per table on ``id``, so it scales like the tables themselves.

``fixpoint_runs`` applies the sync again and again to its own output.  Concepts whose dump rows
disagree on their flag flip on every run, and rows without a concept ID create a concept on every
run, so such a dictionary never reaches a run that changes nothing; the per-run counts show it.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from termweave.operators.keys import max_id
from termweave.plans.common import accepted_dump, load, union_all
from termweave.plans.sync import ENTRY_COLUMNS, sync_dump
from termweave.session import RUN_TS, materialize, side_by_side
from termweave.sources.tables import Dictionary

FLAGGED_TABLES = ("concepts", "terminologicals")


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted and updated rows of one table, compared on the columns it had before the run."""
    cols = before.columns
    old = before.select(F.col("id"), F.struct(*[F.col(c) for c in cols]).alias("_old"), F.lit(True).alias("_seen"))
    new = after.select(*cols)
    # a row above all earlier ids is new; only the others have to meet the earlier rows
    last = max_id(before)
    added = new.where(F.col("id") > last).withColumns({"_old": F.lit(None).cast(old.schema["_old"].dataType), "_seen": F.lit(None).cast("boolean")})
    joined = new.where(F.col("id") <= last).join(old, "id", "left").unionByName(added)
    action = F.when(F.col("_seen").isNull(), F.lit("insert")).when(
        ~F.struct(*[F.col(c) for c in cols]).eqNullSafe(F.col("_old")), F.lit("update")
    )
    flagged = name in FLAGGED_TABLES
    return joined.select(
        F.lit(name).alias("table_name"),
        action.alias("action"),
        F.col("ext_id"),
        (F.col("terminology_class") if name == "terminologicals" else F.lit(None).cast("string")).alias(
            "terminology_class"
        ),
        (F.col("_old.is_deprecated") if flagged else F.lit(None).cast("boolean")).alias("old_flag"),
        (F.col("is_deprecated") if flagged else F.lit(None).cast("boolean")).alias("new_flag"),
    ).where(F.col("action").isNotNull())


def change_set(before: Dictionary, after: Dictionary) -> DataFrame:
    """One row per inserted or updated row of the five tables."""
    b, a = before.tables(), after.tables()
    return union_all([table_changes(n, b[n], a[n]) for n in b])


def dictionary_change_set(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Everything a dump sync run changed, one row per inserted or updated dictionary row."""
    d = load(spark, data_dir)
    after = sync_dump(d, accepted_dump(spark, data_dir), run_ts).dictionary
    return change_set(d, after)


FIXPOINT_SCHEMA = StructType(
    [
        StructField("run", IntegerType()),
        StructField("concepts_updated", LongType()),
        StructField("concepts_added", LongType()),
        StructField("entries_added", LongType()),
        StructField("entries_staged", LongType()),
        StructField("flipping_concepts", LongType()),
    ]
)


def _settle(d: Dictionary) -> Dictionary:
    """The next run's input: dictionary columns only, computed once and cut from the lineage."""
    tables = d.tables()
    tables["terminologicals"] = tables["terminologicals"].select(ENTRY_COLUMNS)
    written = side_by_side(*[partial(materialize, df) for df in tables.values()])
    return Dictionary(**dict(zip(tables, written)))


def fixpoint_runs(
    spark: SparkSession, d: Dictionary, dump: DataFrame, run_ts: dt.datetime = RUN_TS, max_runs: int = 5
) -> DataFrame:
    """Per run: counts of changes, until a run changes nothing or ``max_runs`` runs were made.

    Each run's tables are materialized before the next run reads them, so the plan of run i does
    not contain runs 1..i-1.  Only the eleven counts per run reach the driver.
    """
    dump = materialize(dump)
    rows = []
    previous_flips: DataFrame | None = None
    current = d
    for run in range(1, max_runs + 1):
        result = sync_dump(current, dump, run_ts)
        flips, counted = side_by_side(lambda: materialize(result.steps["concept_flag_sync"].select("id")), result.metrics().collect)
        counts = {r["metric"]: int(r["value"]) for r in counted}
        flipping = 0 if previous_flips is None else flips.join(previous_flips, "id", "left_semi").count()
        added = sum(v for k, v in counts.items() if "_added_" in k)
        staged = sum(v for k, v in counts.items() if k.endswith("_staged"))
        rows.append((run, counts["concepts_updated"], counts["concepts_added"], added, staged, flipping))
        if run == max_runs or all(v == 0 for v in counts.values()):
            break
        current = _settle(result.dictionary)
        previous_flips = flips
    return spark.createDataFrame(rows, FIXPOINT_SCHEMA)


def sync_fixpoint_check(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS, max_runs: int = 5
) -> DataFrame:
    """Repeated dump syncs with the same dump: one row of counts per run."""
    return fixpoint_runs(spark, load(spark, data_dir), accepted_dump(spark, data_dir), run_ts, max_runs)
