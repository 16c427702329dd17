"""ID backfill: give newly issued registry IDs to locally created entries and their concepts.

The feed carries, per issued term, its concept, definition and abbreviation IDs and texts and the
owning organization.  Local entries (no registry ID, no owner) are claimed by **exact text**:

- terms and definitions of *known* concepts (the feed's concept ID is stored) by text within that
  concept;
- terms and definitions of local concepts by text alone, from feed rows of *new* concepts;
- abbreviations with a parent term by text alone, from any feed row.

When several feed rows could claim one entry, the lowest (registry ID, organization id), nulls
last, wins.  The feed is reduced to that winner per match key before it meets the entries, so a
common text costs one feed row however often it repeats.  Concepts then take the concept ID of
new feed rows whose term ID one of their entries just received.  Items matching no suitable entry
are reported before any update.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.joins import bounded_broadcast
from termweave.operators.keys import assign_ids, first_per_key, max_id
from termweave.operators.update import update_from
from termweave.plans.common import feed_rows, count_rows, load, ts_lit, union_all
from termweave.session import RUN_TS, materialize, scratch_store
from termweave.sources import publish
from termweave.sources.tables import Dictionary
from termweave.sources.validate import FEED_ROWS_CTE

# Per class: (feed ID column, feed text column).
FEED_ITEMS = {
    "term": ("ext_term_id", "term_content"),
    "definition": ("ext_definition_id", "definition_content"),
    "abbreviation": ("ext_abbreviation_id", "abbreviation_content"),
}


# --------------------------------------------------------------------------- split


def split(feed: DataFrame, concepts: DataFrame) -> DataFrame:
    """Feed rows with ``side``: 'known' (concept ID stored), 'new' (not stored) or 'none' (null)."""
    stored = concepts.where(F.col("ext_id").isNotNull()).select(F.col("ext_id").alias("ext_concept_id")).distinct()
    marked = feed.join(stored.withColumn("_known", F.lit(True)), "ext_concept_id", "left")
    side = (
        F.when(F.col("ext_concept_id").isNull(), F.lit("none"))
        .when(F.col("_known"), F.lit("known"))
        .otherwise(F.lit("new"))
    )
    return marked.withColumn("side", side).drop("_known")


def split_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row with the side it falls on."""
    d = load(spark, data_dir)
    return split(feed_rows(spark, data_dir), d.concepts).select(
        "ext_concept_id", "ext_term_id", "term_content", "side"
    )


# DuckDB SQL: accepted feed rows with their side (known / new / none).
SIDED_FEED_CTE = f"""{FEED_ROWS_CTE},
sided AS (
    SELECT f.*, CASE WHEN f.ext_concept_id IS NULL THEN 'none'
                     WHEN EXISTS (SELECT 1 FROM concepts c WHERE c.ext_id = f.ext_concept_id) THEN 'known'
                     ELSE 'new' END AS side
    FROM feed_rows f
)"""

SPLIT_FEED_SQL = f"""
WITH {SIDED_FEED_CTE}
SELECT ext_concept_id, ext_term_id, term_content, side FROM sided
"""


# --------------------------------------------------------------------------- not-found audit

# DuckDB SQL of each not-found part, over the sided feed.
_MISSING_TERMS_SELECT = """
SELECT 'term' AS terminology_class, s.ext_term_id AS ext_id, s.term_content AS content FROM sided s
WHERE s.side = '{side}' AND s.ext_term_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM terminologicals t JOIN concepts c ON t.concept_id = c.id
                  WHERE t.terminology_class = 'term' AND t.content = s.term_content)"""
_MISSING_DEFINITIONS_KNOWN_SELECT = """
SELECT 'definition' AS terminology_class, s.ext_definition_id AS ext_id, s.definition_content AS content FROM sided s
WHERE s.side = 'known' AND s.ext_definition_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM terminologicals t JOIN concepts c ON t.concept_id = c.id
                  WHERE t.terminology_class = 'definition' AND t.content = s.definition_content
                    AND c.ext_id = s.ext_concept_id)"""
_MISSING_DEFINITIONS_NEW_SELECT = """
SELECT 'definition' AS terminology_class, s.ext_definition_id AS ext_id, s.definition_content AS content FROM sided s
WHERE s.side = 'new' AND s.ext_definition_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM terminologicals t
                  WHERE t.terminology_class = 'definition' AND t.content = s.definition_content)"""
_MISSING_ABBREVIATIONS_SELECT = """
SELECT 'abbreviation' AS terminology_class, s.ext_abbreviation_id AS ext_id, s.abbreviation_content AS content
FROM sided s
WHERE s.ext_abbreviation_id IS NOT NULL AND s.abbreviation_content IS NOT NULL AND s.abbreviation_content <> 'NULL'
  AND NOT EXISTS (SELECT 1 FROM terminologicals t
                  WHERE t.terminology_class = 'abbreviation' AND t.term_id IS NOT NULL
                    AND t.content = s.abbreviation_content)"""

FEED_MISSING_TERMS_KNOWN_SQL = f"WITH {SIDED_FEED_CTE} {_MISSING_TERMS_SELECT.format(side='known')}"
FEED_MISSING_TERMS_NEW_SQL = f"WITH {SIDED_FEED_CTE} {_MISSING_TERMS_SELECT.format(side='new')}"
FEED_MISSING_DEFINITIONS_KNOWN_SQL = f"WITH {SIDED_FEED_CTE} {_MISSING_DEFINITIONS_KNOWN_SELECT}"
FEED_MISSING_DEFINITIONS_NEW_SQL = f"WITH {SIDED_FEED_CTE} {_MISSING_DEFINITIONS_NEW_SELECT}"
FEED_MISSING_ABBREVIATIONS_SQL = f"WITH {SIDED_FEED_CTE} {_MISSING_ABBREVIATIONS_SELECT}"
NOT_FOUND_REPORT_SQL = f"""
WITH {SIDED_FEED_CTE},
parts AS ({_MISSING_TERMS_SELECT.format(side='known')}
    UNION ALL {_MISSING_TERMS_SELECT.format(side='new')}
    UNION ALL {_MISSING_DEFINITIONS_KNOWN_SELECT}
    UNION ALL {_MISSING_DEFINITIONS_NEW_SELECT}
    UNION ALL {_MISSING_ABBREVIATIONS_SELECT})
SELECT *, TIMESTAMP '2026-07-01 00:00:00' AS created_at, TIMESTAMP '2026-07-01 00:00:00' AS updated_at FROM parts
"""


def _report(rows: DataFrame, cls: str) -> DataFrame:
    id_col, text_col = FEED_ITEMS[cls]
    return rows.select(F.lit(cls).alias("terminology_class"), F.col(id_col).alias("ext_id"), F.col(text_col).alias("content"))


def texts_in_use(d: Dictionary) -> DataFrame:
    """Distinct (terminology_class, content) that count as present: terms of a stored concept, all definitions, and
    abbreviations with a parent term."""
    concept_ids = d.concepts.select(F.col("id").alias("concept_id"), F.lit(True).alias("_stored")).distinct()
    cls = F.col("terminology_class")
    counts = (cls == "definition") | ((cls == "term") & F.col("_stored")) | ((cls == "abbreviation") & F.col("term_id").isNotNull())
    return d.terminologicals.join(concept_ids, "concept_id", "left").where(counts).select("terminology_class", "content").distinct()


def concept_definitions(d: Dictionary) -> DataFrame:
    """Distinct (content, ext_concept_id) of the definitions of each concept."""
    definitions = d.terminologicals.where(F.col("terminology_class") == "definition").select("content", "concept_id")
    concepts = d.concepts.select(F.col("id").alias("concept_id"), F.col("ext_id").alias("ext_concept_id"))
    return definitions.join(concepts, "concept_id").select("content", "ext_concept_id").distinct()


def _missing(rows: DataFrame, d: Dictionary, cls: str) -> DataFrame:
    """Rows with an ID of ``cls`` whose text is nowhere in use."""
    id_col, text_col = FEED_ITEMS[cls]
    texts = texts_in_use(d).where(F.col("terminology_class") == cls).select(F.col("content").alias(text_col))
    return _report(rows.where(F.col(id_col).isNotNull()).join(texts, text_col, "left_anti"), cls)


def missing_terms(rows: DataFrame, d: Dictionary) -> DataFrame:
    """Rows with a term ID whose text equals no term attached to any stored concept."""
    return _missing(rows, d, "term")


def missing_definitions_in_concept(rows: DataFrame, d: Dictionary) -> DataFrame:
    """Known rows with a definition ID whose text equals no definition of that same concept."""
    texts = concept_definitions(d).withColumnRenamed("content", "definition_content")
    kept = rows.where(F.col("ext_definition_id").isNotNull()).join(texts, ["definition_content", "ext_concept_id"], "left_anti")
    return _report(kept, "definition")


def missing_definitions_anywhere(rows: DataFrame, d: Dictionary) -> DataFrame:
    """Rows with a definition ID whose text equals no definition at all."""
    return _missing(rows, d, "definition")


def missing_abbreviations(feed: DataFrame, d: Dictionary) -> DataFrame:
    """Rows with an abbreviation ID and real text (not null, not 'NULL') matching no linked abbreviation."""
    return _missing(feed.where(F.col("abbreviation_content") != F.lit("NULL")), d, "abbreviation")


def not_found(sided: DataFrame, d: Dictionary) -> dict[str, DataFrame]:
    """The five not-found parts, judged on the dictionary as given."""
    known = sided.where(F.col("side") == "known")
    new = sided.where(F.col("side") == "new")
    return {
        "feed_missing_terms_known": missing_terms(known, d),
        "feed_missing_terms_new": missing_terms(new, d),
        "feed_missing_definitions_known": missing_definitions_in_concept(known, d),
        "feed_missing_definitions_new": missing_definitions_anywhere(new, d),
        "feed_missing_abbreviations": missing_abbreviations(sided, d),
    }


def not_found_rows(parts: dict[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    stamp = ts_lit(run_ts)
    return union_all(list(parts.values())).withColumn("created_at", stamp).withColumn("updated_at", stamp)


# --------------------------------------------------------------------------- organizations


def feed_organizations(organizations: DataFrame, feed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct (ID, name, mail) of the feed whose (ID, name) pair is not stored."""
    cand = (
        feed.where(F.col("ext_organization_id").isNotNull() & F.col("organization_name").isNotNull())
        .select(
            F.col("ext_organization_id").alias("ext_id"),
            F.col("organization_name").alias("name"),
            F.col("organization_mail_address").alias("mail_address"),
        )
        .distinct()
        .join(organizations.select("ext_id", "name"), ["ext_id", "name"], "left_anti")
    )
    # of two spellings of one ID the lower id claims entries, so the sequence is settled here
    numbered, _ = assign_ids(cand.orderBy("ext_id", "name", "mail_address"), max_id(organizations))
    stamp = ts_lit(run_ts)
    return numbered.select("id", "ext_id", "name", "mail_address", stamp.alias("created_at"), stamp.alias("updated_at"))


# --------------------------------------------------------------------------- claims


def _offers(feed: DataFrame, organizations: DataFrame, cls: str, keys: list[str]) -> DataFrame:
    """Per match key, the winning (registry ID, organization id) among feed rows whose owner resolves.

    ``keys`` are feed columns besides the text; the text column is renamed ``content``.
    """
    id_col, text_col = FEED_ITEMS[cls]
    orgs = bounded_broadcast(organizations.where(F.col("ext_id").isNotNull()).select(
        F.col("ext_id").alias("ext_organization_id"), F.col("id").alias("org_key")
    ))
    cands = feed.join(orgs, "ext_organization_id").select(
        *keys, F.col(text_col).alias("content"), F.col(id_col).alias("new_ext_id"), "org_key"
    )
    return first_per_key(cands, [*keys, "content"], ["new_ext_id", "org_key"], ["new_ext_id", "org_key"])


def _targets(d: Dictionary, cls: str) -> DataFrame:
    """Local entries of ``cls`` that may be claimed: no registry ID, no owner, a stored language."""
    langs = bounded_broadcast(d.languages.select(F.col("id").alias("language_id")).distinct())
    base = d.terminologicals.where(
        (F.col("terminology_class") == cls) & F.col("ext_id").isNull() & F.col("organization_id").isNull()
    )
    base = base.where(F.col("term_id").isNotNull() if cls == "abbreviation" else F.col("term_id").isNull())
    return base.join(langs, "language_id", "left_semi").select("id", "content", "concept_id")


def _claim(rows: DataFrame) -> DataFrame:
    return rows.select("id", F.col("new_ext_id").alias("ext_id"), F.col("org_key").alias("organization_id"))


def _targets_of_known(d: Dictionary, cls: str) -> DataFrame:
    """Claimable entries of concepts with a registry ID, with that ID as ``ext_concept_id``."""
    concepts = d.concepts.where(F.col("ext_id").isNotNull()).select(
        F.col("id").alias("concept_id"), F.col("ext_id").alias("ext_concept_id")
    )
    return _targets(d, cls).join(concepts, "concept_id")


def _targets_of_local(d: Dictionary, cls: str) -> DataFrame:
    """Claimable entries of concepts without a registry ID."""
    local_concepts = d.concepts.where(F.col("ext_id").isNull()).select(F.col("id").alias("concept_id")).distinct()
    return _targets(d, cls).join(local_concepts, "concept_id", "left_semi")


def claimable_entries(d: Dictionary) -> DataFrame:
    """All entries that some feed row could claim, with what it has to match.

    ``scope`` is the side of the feed rows that may claim the entry (``any`` for abbreviations); ``in_concept`` is the concept they
    must name, if any; ``content`` is their text.
    """
    anywhere = F.lit(None).cast("string")
    parts = [(_targets(d, "abbreviation"), "abbreviation", "any", anywhere)]
    for cls in ("term", "definition"):
        parts += [(_targets_of_known(d, cls), cls, "known", F.col("ext_concept_id")), (_targets_of_local(d, cls), cls, "new", anywhere)]
    return union_all(
        [
            rows.select("id", F.lit(cls).alias("terminology_class"), F.lit(scope).alias("scope"), concept.alias("in_concept"), "content")
            for rows, cls, scope, concept in parts
        ]
    )


def claims_known(sided: DataFrame, d: Dictionary, cls: str) -> DataFrame:
    """Local terms or definitions of known concepts whose text equals the known feed row's text."""
    offers = _offers(sided.where(F.col("side") == "known"), d.organizations, cls, ["ext_concept_id"])
    return _claim(_targets_of_known(d, cls).join(offers, ["ext_concept_id", "content"]))


def claims_new(sided: DataFrame, d: Dictionary, cls: str) -> DataFrame:
    """Local terms or definitions of local concepts whose text equals a new feed row's text."""
    offers = _offers(sided.where(F.col("side") == "new"), d.organizations, cls, [])
    return _claim(_targets_of_local(d, cls).join(offers, "content"))


def claims_abbreviations(feed: DataFrame, d: Dictionary) -> DataFrame:
    """Local abbreviations with a parent term whose text equals any feed abbreviation's text."""
    offers = _offers(feed, d.organizations, "abbreviation", [])
    return _claim(_targets(d, "abbreviation").join(offers, "content"))


def concept_claims(sided: DataFrame, entries_after: DataFrame, concepts: DataFrame) -> DataFrame:
    """Local concepts owning an entry that now carries a new feed row's term ID.

    Per concept the lowest feed concept ID wins.
    """
    offers = (
        sided.where((F.col("side") == "new") & F.col("ext_term_id").isNotNull())
        .groupBy(F.col("ext_term_id").alias("ext_id"))
        .agg(F.min("ext_concept_id").alias("new_ext_id"))
    )
    owners = entries_after.where(F.col("concept_id").isNotNull()).select("ext_id", "concept_id").join(offers, "ext_id")
    local = concepts.where(F.col("ext_id").isNull()).select(F.col("id").alias("concept_id"))
    return (
        owners.join(local, "concept_id", "left_semi")
        .groupBy(F.col("concept_id").alias("id"))
        .agg(F.min("new_ext_id").alias("ext_id"))
    )


def _stamped(changes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return changes.withColumn("is_deprecated", F.lit(False)).withColumn("updated_at", ts_lit(run_ts))


@dataclass
class BackfillResult:
    dictionary: Dictionary
    not_found: DataFrame
    steps: dict[str, DataFrame] = field(default_factory=dict)

    def metrics(self) -> DataFrame:
        s = self.steps
        return union_all(
            [
                count_rows("organizations_added", s["add_feed_organizations"]),
                count_rows("terms_updated", s["backfill_known_terms"].unionByName(s["backfill_new_terms"])),
                count_rows(
                    "definitions_updated", s["backfill_known_definitions"].unionByName(s["backfill_new_definitions"])
                ),
                count_rows("abbreviations_updated", s["backfill_abbreviations"]),
                count_rows("concepts_updated", s["backfill_concepts"]),
                count_rows("items_not_found", self.not_found),
            ]
        )


def with_feed_organizations(d: Dictionary, feed: DataFrame, run_ts: dt.datetime) -> tuple[Dictionary, DataFrame]:
    """The dictionary with the feed's missing organizations, and those alone."""
    added = feed_organizations(d.organizations, feed, run_ts)
    return d.with_tables(organizations=d.organizations.unionByName(added.select(d.organizations.columns))), added


def entry_claims(sided: DataFrame, d: Dictionary, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """The entry changes of each step; no entry is claimed by two steps."""
    claims = {
        "backfill_known_terms": claims_known(sided, d, "term"),
        "backfill_known_definitions": claims_known(sided, d, "definition"),
        "backfill_new_terms": claims_new(sided, d, "term"),
        "backfill_new_definitions": claims_new(sided, d, "definition"),
        "backfill_abbreviations": claims_abbreviations(sided, d),
    }
    return {name: _stamped(rows, run_ts) for name, rows in claims.items()}


def backfill_ids(d: Dictionary, feed: DataFrame, run_ts: dt.datetime = RUN_TS) -> BackfillResult:
    """Run the whole ID backfill and return the next dictionary, the not-found report and each step."""
    sided = materialize(split(feed, d.concepts))
    report = not_found_rows(not_found(sided, d), run_ts)
    d2, orgs_added = with_feed_organizations(d, sided, run_ts)
    claims = entry_claims(sided, d2, run_ts)
    changes = materialize(union_all([rows.withColumn("_step", F.lit(name)) for name, rows in claims.items()]))
    steps = {name: changes.where(F.col("_step") == name).drop("_step") for name in claims}
    steps["add_feed_organizations"] = orgs_added
    entries = update_from(
        d.terminologicals, changes, "id", ["ext_id", "organization_id", "is_deprecated", "updated_at"]
    )
    concept_changes = materialize(_stamped(concept_claims(sided, entries, d.concepts), run_ts))
    steps["backfill_concepts"] = concept_changes
    concepts = update_from(d.concepts, concept_changes, "id", ["ext_id", "is_deprecated", "updated_at"])
    return BackfillResult(
        dictionary=d2.with_tables(terminologicals=entries, concepts=concepts), not_found=report, steps=steps
    )


BACKFILL_JOB = "id_backfill"
NOT_FOUND_TABLE = "not_found_report"


def publish_backfill(
    spark: SparkSession,
    d: Dictionary,
    feed: DataFrame,
    root: str,
    run_ts: dt.datetime = RUN_TS,
    stop_after_tables: int | None = None,
) -> str:
    """Backfill ``d`` from ``feed`` and publish the five tables, the not-found report and the six counts under ``root``.

    The report is judged on the tables as given and written before any of them.  Returns the run id.
    """

    def compute() -> publish.JobTables:
        result = backfill_ids(d, feed, run_ts)
        result.not_found = materialize(result.not_found)
        return publish.JobTables({NOT_FOUND_TABLE: result.not_found} | result.dictionary.tables(), result.metrics())

    return publish.publish_run(spark, root, BACKFILL_JOB, run_ts, compute, stop_after_tables)


def publish_not_found(spark: SparkSession, d: Dictionary, feed: DataFrame, root: str, run_ts: dt.datetime = RUN_TS) -> str:
    """Write the not-found report alone as the next version under ``root``, which replaces the one before it for readers."""

    def compute() -> publish.JobTables:
        report = materialize(not_found_rows(not_found(split(feed, d.concepts), d), run_ts))
        return publish.JobTables({NOT_FOUND_TABLE: report}, count_rows("items_not_found", report))

    return publish.publish_run(spark, root, NOT_FOUND_TABLE, run_ts, compute)


# --------------------------------------------------------------------------- entry points on stored tables


def run_backfill(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> BackfillResult:
    return backfill_ids(load(spark, data_dir), feed_rows(spark, data_dir), run_ts)


def _part(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    d = load(spark, data_dir)
    return not_found(split(feed_rows(spark, data_dir), d.concepts), d)[name]


def feed_missing_terms_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed terms of known concepts whose text matches no term attached to any concept."""
    return _part(spark, data_dir, "feed_missing_terms_known")


def feed_missing_terms_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed terms of unknown concepts whose text matches no term attached to any concept."""
    return _part(spark, data_dir, "feed_missing_terms_new")


def feed_missing_definitions_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed definitions of known concepts whose text matches no definition of that concept."""
    return _part(spark, data_dir, "feed_missing_definitions_known")


def feed_missing_definitions_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed definitions of unknown concepts whose text matches no definition at all."""
    return _part(spark, data_dir, "feed_missing_definitions_new")


def feed_missing_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed abbreviations whose text matches no abbreviation that has a parent term."""
    return _part(spark, data_dir, "feed_missing_abbreviations")


def not_found_report(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Feed items whose text matches no suitable dictionary entry, before any update."""
    root = scratch_store(spark, NOT_FOUND_TABLE)
    run_id = publish_not_found(spark, load(spark, data_dir), feed_rows(spark, data_dir), root, run_ts)
    return publish.read_run_table(spark, root, run_id, NOT_FOUND_TABLE)


def add_feed_organizations(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Feed organizations whose (registry ID, name) pair the dictionary lacks."""
    return feed_organizations(load(spark, data_dir).organizations, feed_rows(spark, data_dir), run_ts)


def _step(spark: SparkSession, data_dir: str, name: str, run_ts: dt.datetime) -> DataFrame:
    """The entry changes of one step, without computing the others."""
    d = load(spark, data_dir)
    sided = materialize(split(feed_rows(spark, data_dir), d.concepts))
    return entry_claims(sided, with_feed_organizations(d, sided, run_ts)[0], run_ts)[name]


def backfill_known_terms(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Local terms of known concepts claimed by text."""
    return _step(spark, data_dir, "backfill_known_terms", run_ts)


def backfill_known_definitions(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Local definitions of known concepts claimed by text."""
    return _step(spark, data_dir, "backfill_known_definitions", run_ts)


def backfill_new_terms(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Local terms of local concepts claimed by text from feed rows of new concepts."""
    return _step(spark, data_dir, "backfill_new_terms", run_ts)


def backfill_new_definitions(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Local definitions of local concepts claimed by text from feed rows of new concepts."""
    return _step(spark, data_dir, "backfill_new_definitions", run_ts)


def backfill_abbreviations(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Local abbreviations claimed by text from any feed row."""
    return _step(spark, data_dir, "backfill_abbreviations", run_ts)


def backfill_concepts(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Local concepts given the concept ID of a new feed row whose term ID one of their entries received."""
    return run_backfill(spark, data_dir, run_ts).steps["backfill_concepts"]


def id_backfill(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The terminologicals table that an ID backfill publishes."""
    root = scratch_store(spark, BACKFILL_JOB)
    run_id = publish_backfill(spark, load(spark, data_dir), feed_rows(spark, data_dir), root, run_ts)
    return publish.read_run_table(spark, root, run_id, "terminologicals").select(
        "id", "ext_id", "terminology_class", "content", "is_deprecated", "language_id", "organization_id",
        "term_id", "concept_id", "updated_at",
    )


def backfill_metrics(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The six counts of an ID backfill run."""
    return run_backfill(spark, data_dir, run_ts).metrics()

