"""Data-quality audits of the registry files and the dictionary.

They explain why a sync or backfill behaves as it does: flag spellings each reading sees
differently, concepts whose dump rows disagree, registry IDs stored twice, homonyms that a
text match claims at once, text that drifted from the registry, broken links.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.flags import flag_reading, lenient_flag, strict_flag
from termweave.functions.text import fold_space_case
from termweave.operators.components import connected_components
from termweave.operators.joins import bounded_broadcast
from termweave.operators.unpivot import unpivot_entries
from termweave.plans.common import accepted_dump, count_rows, feed_rows, load, union_all
from termweave.session import RUN_TS, materialize, scratch_store
from termweave.sources import publish
from termweave.sources.large_csv import read_large_csv
from termweave.sources.schemas import DUMP_COLUMNS, ENTRY_CLASSES
from termweave.sources.tables import Dictionary, read_dump_table, read_feed_table
from termweave.sources.validate import ACCEPTED_DUMP_CTE, ACCEPTED_FEED_CTE, FEED_ROWS_CTE, validate_dump, validate_feed

FLAG_COLUMNS = ("term_is_deprecated", "concept_is_deprecated", "definition_is_deprecated", "abbreviation_is_deprecated")


# --------------------------------------------------------------------------- load checks


def _publish_load(
    spark: SparkSession, root: str, table: str, split: Callable[[], tuple[DataFrame, DataFrame]], run_ts: dt.datetime, may_be_empty: bool
) -> str:
    """Publish the accepted rows as ``table`` and the others beside it; readers of ``root`` then no longer see the load before."""

    def compute() -> publish.JobTables:
        accepted, quarantined = (materialize(rows) for rows in split())
        if not may_be_empty and accepted.isEmpty():
            raise ValueError(f"no row of {table} was accepted")
        counts = count_rows("rows_accepted", accepted).unionByName(count_rows("rows_quarantined", quarantined))
        return publish.JobTables({"quarantined_rows": quarantined, table: accepted}, counts)

    return publish.publish_run(spark, root, f"load_{table}", run_ts, compute)


def publish_dump_load(spark: SparkSession, raw: DataFrame, root: str, run_ts: dt.datetime = RUN_TS) -> str:
    """Check a dump as delivered and publish its accepted and quarantined rows; without an accepted row the load fails."""
    return _publish_load(spark, root, "registry_dump", lambda: validate_dump(raw), run_ts, may_be_empty=False)


def publish_feed_load(spark: SparkSession, raw: DataFrame, root: str, run_ts: dt.datetime = RUN_TS) -> str:
    """Check an ID feed as delivered and publish it in place of the feed loaded before, with its quarantined rows beside it."""
    return _publish_load(spark, root, "id_feed", lambda: validate_feed(raw), run_ts, may_be_empty=True)


def publish_csv_load(spark: SparkSession, path: str, root: str, run_ts: dt.datetime = RUN_TS) -> str:
    """Load a dump delivered as CSV and publish its distinct rows, each with its number of copies; nothing is checked or left out.

    A broken record fails the load, and nothing is published then.
    """

    def compute() -> publish.JobTables:
        rows = read_large_csv(spark, path, DUMP_COLUMNS)
        loaded = materialize(rows.groupBy(DUMP_COLUMNS).agg(F.count(F.lit(1)).alias("row_count")))
        counts = loaded.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("value")).select(F.lit("rows_loaded").alias("metric"), "value")
        return publish.JobTables({"registry_dump": loaded}, counts)

    return publish.publish_run(spark, root, "load_dump_csv", run_ts, compute)


def dump_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted dump rows (key columns shown), as a load publishes them together with the quarantined rows."""
    root = scratch_store(spark, "dump_load")
    run_id = publish_dump_load(spark, read_dump_table(spark, data_dir), root)
    return publish.read_run_table(spark, root, run_id, "registry_dump").select("term_id", "concept_id", "language_id", "term_content", "concept_is_deprecated")


DUMP_LOAD_VALIDATE_SQL = f"""
WITH {ACCEPTED_DUMP_CTE}
SELECT term_id, concept_id, language_id, term_content, concept_is_deprecated FROM accepted_dump
"""


FEED_LOAD_VALIDATE_SQL = f"""
WITH {ACCEPTED_FEED_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY ext_concept_id, ext_term_id, term_content, ext_definition_id,
        definition_content, ext_abbreviation_id, abbreviation_content, ext_language_id, language_name,
        ext_organization_id, organization_name, organization_mail_address) AS row_count
    FROM accepted_feed
)
SELECT ext_concept_id, ext_term_id, term_content, ext_definition_id, definition_content, ext_abbreviation_id,
       abbreviation_content, ext_organization_id, organization_name, row_count
FROM counted
"""


def feed_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed rows, repeats kept, each with the number of identical copies, as a load publishes them."""
    root = scratch_store(spark, "feed_load")
    run_id = publish_feed_load(spark, read_feed_table(spark, data_dir), root)
    return publish.read_run_table(spark, root, run_id, "id_feed").select(
        "ext_concept_id", "ext_term_id", "term_content", "ext_definition_id", "definition_content",
        "ext_abbreviation_id", "abbreviation_content", "ext_organization_id", "organization_name", "row_count",
    )


# --------------------------------------------------------------------------- dump audits


def flag_spellings(dump: DataFrame) -> DataFrame:
    """Each raw spelling of the four flag columns, its row count and both readings."""
    parts = [
        dump.select(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in FLAG_COLUMNS
    ]
    counted = union_all(parts).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counted.select(
        "column_name", "raw_value", "rows",
        flag_reading(F.col("raw_value")).alias("strict"),
        lenient_flag(F.col("raw_value")).alias("lenient"),
    )


FLAG_SPELLING_AUDIT_SQL = """
WITH spellings AS (
    SELECT 'term_is_deprecated' AS column_name, term_is_deprecated AS raw_value FROM registry_dump
    UNION ALL SELECT 'concept_is_deprecated', concept_is_deprecated FROM registry_dump
    UNION ALL SELECT 'definition_is_deprecated', definition_is_deprecated FROM registry_dump
    UNION ALL SELECT 'abbreviation_is_deprecated', abbreviation_is_deprecated FROM registry_dump
)
SELECT column_name, raw_value, count(*) AS rows,
       CASE WHEN raw_value IS NULL THEN 'null'
            WHEN lower(trim(raw_value)) IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN 'true'
            WHEN lower(trim(raw_value)) IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN 'false'
            ELSE 'invalid' END AS strict,
       coalesce(raw_value = '1', false) AS lenient
FROM spellings GROUP BY column_name, raw_value
"""


def flag_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the strict and lenient readings interpret every raw flag spelling in the dump."""
    return flag_spellings(read_dump_table(spark, data_dir))


def flag_conflicts(dump: DataFrame, concepts: DataFrame) -> DataFrame:
    """Registry concepts whose rows say both true and false (strict reading)."""
    read = dump.where(F.col("concept_id").isNotNull()).select(
        "concept_id", strict_flag(F.col("concept_is_deprecated")).alias("flag")
    )
    per = read.groupBy("concept_id").agg(
        F.count_if(F.col("flag").eqNullSafe(F.lit(True))).cast("long").alias("true_rows"),
        F.count_if(F.col("flag").eqNullSafe(F.lit(False))).cast("long").alias("false_rows"),
    ).where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))
    known = concepts.select(F.col("ext_id").alias("concept_id")).distinct().withColumn("known", F.lit(True))
    return per.join(known, "concept_id", "left").select(
        "concept_id", "true_rows", "false_rows", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


CONCEPT_FLAG_CONFLICTS_SQL = f"""
WITH {ACCEPTED_DUMP_CTE},
readings AS (
    SELECT concept_id, CASE WHEN lower(trim(concept_is_deprecated)) IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN true
                            WHEN lower(trim(concept_is_deprecated)) IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN false END AS flag
    FROM accepted_dump WHERE concept_id IS NOT NULL
)
SELECT r.concept_id, count(*) FILTER (WHERE r.flag) AS true_rows, count(*) FILTER (WHERE NOT r.flag) AS false_rows,
       EXISTS (SELECT 1 FROM concepts c WHERE c.ext_id = r.concept_id) AS known
FROM readings r GROUP BY r.concept_id
HAVING count(*) FILTER (WHERE r.flag) > 0 AND count(*) FILTER (WHERE NOT r.flag) > 0
"""


def concept_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry concepts whose dump rows disagree on the concept flag."""
    return flag_conflicts(accepted_dump(spark, data_dir), load(spark, data_dir).concepts)


# DuckDB SQL: accepted dump rows turned into (source_term_id, class, ext_id, content, ...) rows.
UNPIVOTED_DUMP_CTE = f"""{ACCEPTED_DUMP_CTE},
unpivoted AS (
    SELECT term_id AS source_term_id, 'term' AS terminology_class, term_id AS ext_id, term_content AS content,
           term_originator_reference AS originator_reference, term_organization_id AS organization_ext_id,
           term_organization_name AS organization_name, term_is_deprecated AS flag_text
    FROM accepted_dump WHERE term_id IS NOT NULL
    UNION ALL
    SELECT term_id, 'definition', definition_id, definition_content, definition_originator_reference,
           definition_organization_id, definition_organization_name, definition_is_deprecated
    FROM accepted_dump WHERE definition_id IS NOT NULL
    UNION ALL
    SELECT term_id, 'abbreviation', abbreviation_id, abbreviation_content, abbreviation_originator_ref,
           abbreviation_organization_id, abbreviation_organization_name, abbreviation_is_deprecated
    FROM accepted_dump WHERE abbreviation_id IS NOT NULL
)"""

UNPIVOT_DUMP_ENTRIES_SQL = f"WITH {UNPIVOTED_DUMP_CTE} SELECT * FROM unpivoted"


def unpivot_dump_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted dump row as up to three entry rows (term, definition, abbreviation)."""
    return unpivot_entries(accepted_dump(spark, data_dir))


def dump_triples(dump: DataFrame) -> DataFrame:
    """Distinct (class, registry ID, text) of the dump's entries."""
    return unpivot_entries(dump).select("terminology_class", "ext_id", "content").distinct()


def coverage_of_dump(dump: DataFrame, d: Dictionary) -> DataFrame:
    """Per class: dump IDs, how many are stored, stored with the same text, missing, and extra."""
    dump_ids = unpivot_entries(dump).select("terminology_class", "ext_id").distinct()
    triples = dump_triples(dump)
    stored = d.terminologicals.where(F.col("ext_id").isNotNull()).select("terminology_class", "ext_id", "content")
    stored_ids = stored.select("terminology_class", "ext_id").distinct()
    hit = dump_ids.join(stored_ids, ["terminology_class", "ext_id"], "left_semi")
    same_text = (
        triples.join(stored.distinct(), ["terminology_class", "ext_id", "content"], "left_semi")
        .select("terminology_class", "ext_id")
        .distinct()
    )
    extra = stored_ids.join(dump_ids, ["terminology_class", "ext_id"], "left_anti")

    def per_class(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("terminology_class").agg(F.count(F.lit(1)).cast("long").alias(name))

    classes = d.terminologicals.sparkSession.createDataFrame([(c,) for c in ENTRY_CLASSES], "terminology_class string")
    out = classes
    for df, name in ((dump_ids, "dump_ids"), (hit, "stored"), (same_text, "stored_same_text"), (extra, "extra")):
        out = out.join(per_class(df, name), "terminology_class", "left")
    out = out.fillna(0, ["dump_ids", "stored", "stored_same_text", "extra"])
    return out.select(
        "terminology_class", "dump_ids", "stored", "stored_same_text",
        (F.col("dump_ids") - F.col("stored")).alias("missing"), "extra",
    )


DUMP_COVERAGE_SUMMARY_SQL = f"""
WITH {UNPIVOTED_DUMP_CTE},
dump_ids AS (SELECT DISTINCT terminology_class, ext_id FROM unpivoted),
stored AS (SELECT DISTINCT terminology_class, ext_id FROM terminologicals WHERE ext_id IS NOT NULL),
classes AS (SELECT * FROM (VALUES ('term'), ('definition'), ('abbreviation')) v(terminology_class)),
per_class AS (
    SELECT k.terminology_class,
           (SELECT count(*) FROM dump_ids d WHERE d.terminology_class = k.terminology_class) AS dump_ids,
           (SELECT count(*) FROM dump_ids d WHERE d.terminology_class = k.terminology_class
              AND EXISTS (SELECT 1 FROM stored s WHERE s.terminology_class = d.terminology_class AND s.ext_id = d.ext_id))
             AS stored,
           (SELECT count(*) FROM dump_ids d WHERE d.terminology_class = k.terminology_class
              AND EXISTS (SELECT 1 FROM unpivoted u JOIN terminologicals t
                            ON t.terminology_class = u.terminology_class AND t.ext_id = u.ext_id AND t.content = u.content
                          WHERE u.terminology_class = d.terminology_class AND u.ext_id = d.ext_id)) AS stored_same_text,
           (SELECT count(*) FROM stored s WHERE s.terminology_class = k.terminology_class
              AND NOT EXISTS (SELECT 1 FROM dump_ids d WHERE d.terminology_class = s.terminology_class AND d.ext_id = s.ext_id))
             AS extra
    FROM classes k
)
SELECT terminology_class, dump_ids, stored, stored_same_text, dump_ids - stored AS missing, extra FROM per_class
"""


def dump_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the registry dump the dictionary already holds, per entry class."""
    return coverage_of_dump(accepted_dump(spark, data_dir), load(spark, data_dir))


def text_drift(dump: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored entries whose text differs from the dump's text for the same class and registry ID."""
    triples = dump_triples(dump).withColumnRenamed("content", "dump_content")
    stored = entries.where(F.col("ext_id").isNotNull()).select(
        "id", "terminology_class", "ext_id", F.col("content").alias("stored_content")
    )
    joined = stored.join(triples, ["terminology_class", "ext_id"])
    differs = ~F.col("stored_content").eqNullSafe(F.col("dump_content"))
    return joined.where(differs).select(
        "id", "terminology_class", "ext_id", "stored_content", "dump_content",
        F.coalesce(
            fold_space_case(F.col("stored_content")) == fold_space_case(F.col("dump_content")), F.lit(False)
        ).alias("same_folded"),
    )


TEXT_DRIFT_REPORT_SQL = f"""
WITH {UNPIVOTED_DUMP_CTE},
triples AS (SELECT DISTINCT terminology_class, ext_id, content FROM unpivoted)
SELECT t.id, t.terminology_class, t.ext_id, t.content AS stored_content, x.content AS dump_content,
       coalesce(lower(trim(regexp_replace(t.content, '\\s+', ' ', 'g')))
                = lower(trim(regexp_replace(x.content, '\\s+', ' ', 'g'))), false) AS same_folded
FROM terminologicals t JOIN triples x ON t.terminology_class = x.terminology_class AND t.ext_id = x.ext_id
WHERE t.content IS DISTINCT FROM x.content
"""


def text_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entries whose text drifted from the registry dump's text."""
    return text_drift(accepted_dump(spark, data_dir), load(spark, data_dir).terminologicals)


# --------------------------------------------------------------------------- dictionary audits


def duplicate_dimensions(d: Dictionary) -> DataFrame:
    """Registry IDs stored on two or more rows of languages, organizations or concept types."""
    parts = []
    for name, df in (("languages", d.languages), ("organizations", d.organizations), ("concept_types", d.concept_types)):
        parts.append(
            df.where(F.col("ext_id").isNotNull())
            .groupBy("ext_id")
            .agg(
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.count_distinct("name").cast("long").alias("names"),
                F.min("id").alias("lowest_id"),
            )
            .where(F.col("rows") >= 2)
            .select(F.lit(name).alias("table_name"), "ext_id", "rows", "names", "lowest_id")
        )
    return union_all(parts)


DUPLICATE_DIMENSION_REPORT_SQL = """
SELECT 'languages' AS table_name, ext_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT name) AS BIGINT) AS names, MIN(id) AS lowest_id
FROM languages WHERE ext_id IS NOT NULL GROUP BY ext_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'organizations', ext_id, COUNT(*), COUNT(DISTINCT name), MIN(id)
FROM organizations WHERE ext_id IS NOT NULL GROUP BY ext_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'concept_types', ext_id, COUNT(*), COUNT(DISTINCT name), MIN(id)
FROM concept_types WHERE ext_id IS NOT NULL GROUP BY ext_id HAVING COUNT(*) >= 2
"""


def duplicate_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry IDs stored more than once in languages, organizations or concept types."""
    return duplicate_dimensions(load(spark, data_dir))


def duplicate_ids(d: Dictionary) -> DataFrame:
    """Registry IDs carried by several concepts, or by several entries of one class."""
    concepts = (
        d.concepts.where(F.col("ext_id").isNotNull())
        .groupBy("ext_id")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.min("id").alias("lowest_id"))
        .where(F.col("rows") >= 2)
        .select(F.lit("concepts").alias("table_name"), "ext_id", "rows", F.lit(0).cast("long").alias("distinct_contents"), "lowest_id")
    )
    entries = (
        d.terminologicals.where(F.col("ext_id").isNotNull())
        .groupBy("terminology_class", "ext_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct("content").cast("long").alias("distinct_contents"),
            F.min("id").alias("lowest_id"),
        )
        .where(F.col("rows") >= 2)
        .select(F.col("terminology_class").alias("table_name"), "ext_id", "rows", "distinct_contents", "lowest_id")
    )
    return concepts.unionByName(entries)


DUPLICATE_EXTERNAL_IDS_SQL = """
SELECT 'concepts' AS table_name, ext_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(0 AS BIGINT) AS distinct_contents, MIN(id) AS lowest_id
FROM concepts WHERE ext_id IS NOT NULL GROUP BY ext_id HAVING COUNT(*) >= 2
UNION ALL
SELECT terminology_class, ext_id, COUNT(*), COUNT(DISTINCT content), MIN(id)
FROM terminologicals WHERE ext_id IS NOT NULL GROUP BY terminology_class, ext_id HAVING COUNT(*) >= 2
"""


def duplicate_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry IDs carried by more than one entry or more than one concept."""
    return duplicate_ids(load(spark, data_dir))


def integrity_problems(d: Dictionary) -> DataFrame:
    """One row per (entry, problem) for links that break the dictionary's shape."""
    e = d.terminologicals
    concept_ids = d.concepts.select(F.col("id").alias("concept_id")).distinct().withColumn("_c", F.lit(True))
    lang_ids = bounded_broadcast(d.languages.select(F.col("id").alias("language_id")).distinct()).withColumn(
        "_l", F.lit(True)
    )
    org_ids = bounded_broadcast(d.organizations.select(F.col("id").alias("organization_id")).distinct()).withColumn(
        "_o", F.lit(True)
    )
    term_ids = (
        e.where(F.col("terminology_class") == "term").select(F.col("id").alias("term_id")).distinct()
        .withColumn("_t", F.lit(True))
    )
    j = (
        e.select("id", "terminology_class", "concept_id", "language_id", "organization_id", "term_id")
        .join(concept_ids, "concept_id", "left")
        .join(lang_ids, "language_id", "left")
        .join(org_ids, "organization_id", "left")
        .join(term_ids, "term_id", "left")
    )
    cls = F.col("terminology_class")
    checks = [
        ("dangling_concept", F.col("concept_id").isNotNull() & F.col("_c").isNull()),
        ("dangling_language", F.col("language_id").isNotNull() & F.col("_l").isNull()),
        ("dangling_organization", F.col("organization_id").isNotNull() & F.col("_o").isNull()),
        ("dangling_parent", F.col("term_id").isNotNull() & F.col("_t").isNull()),
        ("term_without_concept", (cls == "term") & F.col("concept_id").isNull()),
        ("definition_without_concept", (cls == "definition") & F.col("concept_id").isNull()),
        ("abbreviation_without_parent", (cls == "abbreviation") & F.col("term_id").isNull()),
        ("abbreviation_with_concept", (cls == "abbreviation") & F.col("concept_id").isNotNull()),
        ("unknown_class", ~cls.isin(*ENTRY_CLASSES)),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return j.select("id", "terminology_class", F.explode(problems).alias("problem"))


DICTIONARY_INTEGRITY_CHECK_SQL = """
WITH e AS (SELECT * FROM terminologicals),
p AS (
  SELECT id, terminology_class, 'dangling_concept' AS problem FROM e
   WHERE concept_id IS NOT NULL AND concept_id NOT IN (SELECT id FROM concepts)
  UNION ALL SELECT id, terminology_class, 'dangling_language' FROM e
   WHERE language_id IS NOT NULL AND language_id NOT IN (SELECT id FROM languages)
  UNION ALL SELECT id, terminology_class, 'dangling_organization' FROM e
   WHERE organization_id IS NOT NULL AND organization_id NOT IN (SELECT id FROM organizations)
  UNION ALL SELECT id, terminology_class, 'dangling_parent' FROM e
   WHERE term_id IS NOT NULL AND term_id NOT IN (SELECT id FROM e WHERE terminology_class = 'term')
  UNION ALL SELECT id, terminology_class, 'term_without_concept' FROM e
   WHERE terminology_class = 'term' AND concept_id IS NULL
  UNION ALL SELECT id, terminology_class, 'definition_without_concept' FROM e
   WHERE terminology_class = 'definition' AND concept_id IS NULL
  UNION ALL SELECT id, terminology_class, 'abbreviation_without_parent' FROM e
   WHERE terminology_class = 'abbreviation' AND term_id IS NULL
  UNION ALL SELECT id, terminology_class, 'abbreviation_with_concept' FROM e
   WHERE terminology_class = 'abbreviation' AND concept_id IS NOT NULL
  UNION ALL SELECT id, terminology_class, 'unknown_class' FROM e
   WHERE terminology_class NOT IN ('term', 'definition', 'abbreviation')
)
SELECT * FROM p
"""


def dictionary_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose links break the dictionary's shape."""
    return integrity_problems(load(spark, data_dir))


def homonyms(d: Dictionary) -> DataFrame:
    """Term texts carried under two or more concepts."""
    return (
        d.terminologicals.where(
            (F.col("terminology_class") == "term") & F.col("content").isNotNull() & F.col("concept_id").isNotNull()
        )
        .groupBy("content")
        .agg(
            F.count_distinct("concept_id").cast("long").alias("concepts"),
            F.count(F.lit(1)).cast("long").alias("entries"),
            F.count_if(F.col("ext_id").isNull()).cast("long").alias("local_entries"),
            F.count_distinct("language_id").cast("long").alias("languages"),
        )
        .where(F.col("concepts") >= 2)
    )


HOMONYM_REPORT_SQL = """
SELECT content, CAST(COUNT(DISTINCT concept_id) AS BIGINT) AS concepts, CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(*) FILTER (WHERE ext_id IS NULL) AS BIGINT) AS local_entries,
       CAST(COUNT(DISTINCT language_id) AS BIGINT) AS languages
FROM terminologicals
WHERE terminology_class = 'term' AND content IS NOT NULL AND concept_id IS NOT NULL
GROUP BY content HAVING COUNT(DISTINCT concept_id) >= 2
"""


def homonym_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term texts shared by several concepts."""
    return homonyms(load(spark, data_dir))


# --------------------------------------------------------------------------- feed audits


def homonym_clusters(d: Dictionary) -> DataFrame:
    """Concepts linked, directly or through others, by an identical term text in one language.

    One row per concept in a cluster of two or more: the cluster is named by its smallest concept
    id.  Each shared (text, language) is a group node, so a text shared by many concepts never
    expands into all their pairs.
    """
    concept_ids = d.concepts.select(F.col("id").alias("concept_id"))
    terms = (
        d.terminologicals.where(F.col("terminology_class") == "term")
        .select("concept_id", "content", "language_id")
        .join(concept_ids, "concept_id", "left_semi")
    )
    labels = connected_components(terms, "concept_id", ["content", "language_id"])
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "concept_id", F.col("component").cast("long").alias("cluster_id"), "cluster_size"
    )


def homonym_concept_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of concepts sharing term texts in the same language."""
    return homonym_clusters(load(spark, data_dir))


def org_name_conflicts(feed: DataFrame, organizations: DataFrame) -> DataFrame:
    """Organization IDs with more than one name across the feed and the stored organizations."""
    feed_ids = feed.where(F.col("ext_organization_id").isNotNull())
    feed_rows = feed_ids.groupBy(F.col("ext_organization_id").alias("ext_id")).agg(
        F.count(F.lit(1)).cast("long").alias("feed_rows")
    )
    stored_rows = organizations.where(F.col("ext_id").isNotNull()).groupBy("ext_id").agg(
        F.count(F.lit(1)).cast("long").alias("stored_rows")
    )
    names = (
        feed_ids.where(F.col("organization_name").isNotNull())
        .select(F.col("ext_organization_id").alias("ext_id"), F.col("organization_name").alias("name"))
        .unionByName(organizations.where(F.col("ext_id").isNotNull() & F.col("name").isNotNull()).select("ext_id", "name"))
        .distinct()
        .groupBy("ext_id")
        .agg(F.count(F.lit(1)).cast("long").alias("names"))
        .where(F.col("names") > 1)
    )
    return (
        names.join(feed_rows, "ext_id")
        .join(stored_rows, "ext_id", "left")
        .select("ext_id", "names", "feed_rows", F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"))
    )


FEED_ORG_NAME_CONFLICTS_SQL = """
WITH n AS (
  SELECT ext_organization_id AS ext_id, organization_name AS name FROM id_feed
   WHERE ext_organization_id IS NOT NULL AND organization_name IS NOT NULL
  UNION
  SELECT o.ext_id, o.name FROM organizations o
   WHERE o.ext_id IS NOT NULL AND o.name IS NOT NULL
     AND o.ext_id IN (SELECT ext_organization_id FROM id_feed)
), nn AS (SELECT ext_id, COUNT(*) AS names FROM n GROUP BY ext_id HAVING COUNT(*) > 1)
SELECT nn.ext_id, CAST(nn.names AS BIGINT) AS names,
       CAST((SELECT COUNT(*) FROM id_feed f WHERE f.ext_organization_id = nn.ext_id) AS BIGINT) AS feed_rows,
       CAST((SELECT COUNT(*) FROM organizations o WHERE o.ext_id = nn.ext_id) AS BIGINT) AS stored_rows
FROM nn
"""


def feed_org_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization IDs whose names differ between the feed and the dictionary, or within the feed."""
    return org_name_conflicts(feed_rows(spark, data_dir), load(spark, data_dir).organizations)


def rival_offers(feed: DataFrame) -> DataFrame:
    """Term texts the feed offers with two or more distinct registry term IDs."""
    return (
        feed.where(F.col("term_content").isNotNull() & F.col("ext_term_id").isNotNull())
        .groupBy("term_content")
        .agg(
            F.count_distinct("ext_term_id").cast("long").alias("ids"),
            F.min("ext_term_id").alias("lowest_id"),
            F.count(F.lit(1)).cast("long").alias("rows"),
        )
        .where(F.col("ids") >= 2)
    )


FEED_RIVAL_OFFERS_SQL = """
SELECT term_content, CAST(COUNT(DISTINCT ext_term_id) AS BIGINT) AS ids,
       MIN(ext_term_id) AS lowest_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM id_feed WHERE term_content IS NOT NULL AND ext_term_id IS NOT NULL
GROUP BY term_content HAVING COUNT(DISTINCT ext_term_id) >= 2
"""


def feed_rival_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts for which the feed offers more than one registry term ID."""
    return rival_offers(feed_rows(spark, data_dir))


def near_misses(feed: DataFrame, entries: DataFrame) -> DataFrame:
    """Local terms an exact-text backfill misses but whose folded text equals a feed term's.

    Joined on the folded text, after reducing the feed to distinct (text, ID) pairs.
    """
    offers = (
        feed.where(F.col("term_content").isNotNull() & F.col("ext_term_id").isNotNull())
        .select(F.col("term_content").alias("feed_text"), "ext_term_id")
        .distinct()
        .withColumn("_fold", fold_space_case(F.col("feed_text")))
    )
    exact_texts = feed.where(F.col("term_content").isNotNull()).select(F.col("term_content").alias("content")).distinct()
    local = (
        entries.where(
            (F.col("terminology_class") == "term")
            & F.col("ext_id").isNull()
            & F.col("organization_id").isNull()
            & F.col("content").isNotNull()
        )
        .select("id", "content")
        .join(exact_texts, "content", "left_anti")
        .withColumn("_fold", fold_space_case(F.col("content")))
    )
    return local.join(offers, "_fold").select("id", "content", "feed_text", "ext_term_id")


BACKFILL_NEAR_MISSES_SQL = f"""
WITH {FEED_ROWS_CTE},
offers AS (SELECT DISTINCT term_content AS feed_text, ext_term_id FROM feed_rows
           WHERE term_content IS NOT NULL AND ext_term_id IS NOT NULL)
SELECT t.id, t.content, o.feed_text, o.ext_term_id
FROM terminologicals t JOIN offers o
  ON lower(trim(regexp_replace(t.content, '\\s+', ' ', 'g'))) = lower(trim(regexp_replace(o.feed_text, '\\s+', ' ', 'g')))
WHERE t.terminology_class = 'term' AND t.ext_id IS NULL AND t.organization_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM feed_rows f WHERE f.term_content = t.content)
"""


def backfill_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local entries whose text equals a feed text only after folding case and white space."""
    return near_misses(feed_rows(spark, data_dir), load(spark, data_dir).terminologicals)
