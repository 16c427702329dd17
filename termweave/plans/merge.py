"""Merging of dictionary rows that share a registry ID, with every link re-pointed to the row that stays.

Plain dump syncs insert a row for each spelling of a language or organization and for each dump row that carries a new definition,
so registry IDs end up on several rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import non_empty
from termweave.operators.joins import bounded_broadcast
from termweave.plans.common import count_rows, load, union_all
from termweave.plans.sync import publish_sync
from termweave.session import RUN_TS, materialize, scratch_store
from termweave.sources import publish
from termweave.sources.tables import Dictionary, read_dump_table

#: Every link of the dictionary: (table, column, table it points to).
LINKS = [
    ("concepts", "concept_type_id", "concept_types"),
    ("terminologicals", "language_id", "languages"),
    ("terminologicals", "organization_id", "organizations"),
    ("terminologicals", "concept_id", "concepts"),
    ("terminologicals", "term_id", "terminologicals"),
]


@dataclass(frozen=True)
class MergeResult:
    dictionary: Dictionary
    #: table_name, terminology_class, ext_id, removed, links: one row per registry ID that several rows carried
    merged: DataFrame


def shared_ids(name: str, table: DataFrame) -> DataFrame:
    """(table_name, terminology_class, ext_id, id, kept) of each row whose non-empty registry ID others carry too.

    Entries share an ID only within their class; ``kept`` is the lowest id.
    """
    cls = F.col("terminology_class") if name == "terminologicals" else F.lit(None).cast("string")
    rows = table.where(non_empty(F.col("ext_id"))).select(F.lit(name).alias("table_name"), cls.alias("terminology_class"), "ext_id", "id")
    groups = (
        rows.groupBy(F.col("terminology_class").alias("_class"), F.col("ext_id").alias("_ext_id"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("id").alias("kept"))
        .where(F.col("_rows") > 1)
    )
    same = F.col("terminology_class").eqNullSafe(F.col("_class")) & (F.col("ext_id") == F.col("_ext_id"))
    return rows.join(groups, same).select(*rows.columns, "kept")


def _without_removed(name: str, table: DataFrame, removed: dict[str, DataFrame]) -> DataFrame:
    """``table`` without its removed rows, and with each link to a removed row pointing to the one kept.

    Ids and links alone decide what happens to a row; whole rows then join once, with the rows that change.
    """
    links = {column: target for source, column, target in LINKS if source == name}
    fate = table.select("id", *links).join(removed[name].select("id", F.lit(True).alias("_gone")), "id", "left")
    for column, target in links.items():
        fate = fate.join(removed[target].select(F.col("id").alias(column), F.col("kept").alias(f"_{column}")), column, "left")
    moved = [f"_{column}" for column in links]
    changed = F.col("_gone").isNotNull()
    for column in moved:
        changed = changed | F.col(column).isNotNull()
    changes = bounded_broadcast(materialize(fate.where(changed).select("id", "_gone", *moved)))
    kept = table.join(changes, "id", "left").where(F.col("_gone").isNull())
    return kept.withColumns({column: F.coalesce(f"_{column}", column) for column in links}).select(table.columns)


def merge_rows(d: Dictionary) -> MergeResult:
    """Keep the lowest id of each registry ID, remove the other rows and re-point the links to them.

    Null and dangling links stay as they are.  Links are counted per target before they meet the groups, so a row that very many
    entries point to costs one row.
    """
    tables = d.tables()
    members = materialize(union_all([shared_ids(name, table) for name, table in tables.items()]))
    removed = {name: bounded_broadcast(members.where((F.col("table_name") == name) & (F.col("id") != F.col("kept"))).select("id", "kept")) for name in tables}

    counts = union_all(
        [
            tables[name].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(target))
            for name, column, target in LINKS
        ]
    )
    merged = (
        members.join(counts, ["table_name", "id"], "left")
        .groupBy("table_name", "terminology_class", "ext_id")
        .agg((F.count_distinct("id") - 1).alias("removed"), F.coalesce(F.sum("n"), F.lit(0)).alias("links"))
    )

    out = {name: _without_removed(name, table, removed) for name, table in tables.items()}
    return MergeResult(Dictionary(**out), merged)


def publish_merge(spark: SparkSession, d: Dictionary, root: str, run_ts: dt.datetime = RUN_TS) -> str:
    """Merge ``d`` and publish the five tables with the list of what was merged; returns the run id."""

    def compute() -> publish.JobTables:
        result = merge_rows(d)
        merged = materialize(result.merged)
        removed = merged.agg(F.coalesce(F.sum("removed"), F.lit(0)).alias("value")).select(F.lit("rows_removed").alias("metric"), "value")
        return publish.JobTables(result.dictionary.tables() | {"merged_rows": merged}, count_rows("ids_merged", merged).unionByName(removed))

    return publish.publish_run(spark, root, "dictionary_deduplicate", run_ts, compute)


def dictionary_deduplicate(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The registry IDs merged in the dictionary that a dump sync publishes, with rows removed and links concerned."""
    root = scratch_store(spark, "merge")
    publish_sync(spark, load(spark, data_dir), read_dump_table(spark, data_dir), root, run_ts)
    _, synced = publish.read_current_dictionary(spark, root)
    run_id = publish_merge(spark, synced, root, run_ts)
    return publish.read_run_table(spark, root, run_id, "merged_rows")
