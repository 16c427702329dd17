"""Reports on the state of the dictionary.

Grouped counts aggregate before they join: entries are first counted per (concept, class) or
(language, class), so a concept or language holding a large share of the entries becomes one row
before any shuffle join, and the small dimensions join by a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.joins import bounded_broadcast
from termweave.operators.keys import first_per_key
from termweave.plans.common import load
from termweave.sources.tables import Dictionary

LIVE_CLASSES = ("term", "definition")


def _is_false(c: str) -> F.Column:
    """``c IS FALSE``: null is not false."""
    return F.col(c).eqNullSafe(F.lit(False))


def census(d: Dictionary) -> DataFrame:
    """Live terms and definitions per class and concept type name, sorted.

    An entry counts when its own flag is false (the concept's flag is ignored) and its concept and
    the concept's type resolve; duplicated ids count once per joined row.
    """
    per_concept = (
        d.terminologicals.where(F.col("terminology_class").isin(*LIVE_CLASSES) & _is_false("is_deprecated"))
        .groupBy("concept_id", "terminology_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    concepts = d.concepts.select(F.col("id").alias("concept_id"), "concept_type_id")
    types = bounded_broadcast(d.concept_types.select(F.col("id").alias("concept_type_id"), "name"))
    return (
        per_concept.join(concepts, "concept_id")
        .join(types, "concept_type_id")
        .groupBy("terminology_class", "name")
        .agg(F.sum("n").cast("long").alias("count"))
        .orderBy(F.col("terminology_class").asc_nulls_last(), F.col("name").asc_nulls_last())
    )


CONCEPT_TYPE_CENSUS_SQL = """
SELECT t.terminology_class, ct.name, CAST(COUNT(*) AS BIGINT) AS count
FROM terminologicals t
JOIN concepts c ON c.id = t.concept_id
JOIN concept_types ct ON ct.id = c.concept_type_id
WHERE t.terminology_class IN ('term', 'definition') AND t.is_deprecated IS FALSE
GROUP BY t.terminology_class, ct.name
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def concept_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live terms and definitions per entry class and concept type name."""
    return census(load(spark, data_dir))


def _first_row_per_id(df: DataFrame, cols: list[str]) -> DataFrame:
    """For a dimension whose id may repeat: the lowest-ordered row per id (by all ``cols``)."""
    return first_per_key(df, ["id"], cols, cols)


def languages_census(d: Dictionary) -> DataFrame:
    """Live terms and definitions per language code and class, sorted by code then class."""
    per_lang = (
        d.terminologicals.where(F.col("terminology_class").isin(*LIVE_CLASSES) & _is_false("is_deprecated"))
        .groupBy("language_id", "terminology_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    codes = bounded_broadcast(
        _first_row_per_id(d.languages, ["code"]).select(F.col("id").alias("language_id"), "code")
    )
    return (
        per_lang.join(codes, "language_id", "left")
        .groupBy("code", "terminology_class")
        .agg(F.sum("n").cast("long").alias("count"))
        .orderBy(F.col("code").asc_nulls_last(), F.col("terminology_class").asc_nulls_last())
    )


LANGUAGE_CENSUS_SQL = """
WITH lang AS (
  SELECT id, min(code) AS code FROM languages GROUP BY id
)
SELECT l.code, t.terminology_class, CAST(COUNT(*) AS BIGINT) AS count
FROM terminologicals t LEFT JOIN lang l ON l.id = t.language_id
WHERE t.terminology_class IN ('term', 'definition') AND t.is_deprecated IS FALSE
GROUP BY l.code, t.terminology_class
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def language_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live terms and definitions per language code and class."""
    return languages_census(load(spark, data_dir))


def organization_activity_report(d: Dictionary) -> DataFrame:
    """Entries per owner organization and class: total, live and with a registry ID."""
    per_org = (
        d.terminologicals.where(F.col("organization_id").isNotNull())
        .groupBy("organization_id", "terminology_class")
        .agg(
            F.count(F.lit(1)).cast("long").alias("entries"),
            F.count_if(_is_false("is_deprecated")).cast("long").alias("live"),
            F.count_if(F.col("ext_id").isNotNull()).cast("long").alias("with_registry_id"),
        )
    )
    names = bounded_broadcast(
        first_per_key(d.organizations, ["id"], ["id"], ["name"]).select(F.col("id").alias("organization_id"), "name")
    )
    return per_org.join(names, "organization_id", "left").select(
        "organization_id", "terminology_class", "name", "entries", "live", "with_registry_id"
    )


ORGANIZATION_ACTIVITY_SQL = """
WITH o AS (
  SELECT id, arg_min(name, id) AS name FROM organizations GROUP BY id
)
SELECT t.organization_id, t.terminology_class, o.name,
       CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(*) FILTER (WHERE t.is_deprecated IS FALSE) AS BIGINT) AS live,
       CAST(COUNT(*) FILTER (WHERE t.ext_id IS NOT NULL) AS BIGINT) AS with_registry_id
FROM terminologicals t LEFT JOIN o ON o.id = t.organization_id
WHERE t.organization_id IS NOT NULL
GROUP BY t.organization_id, t.terminology_class, o.name
"""


def organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries each owner organization holds per class, with how many are live."""
    return organization_activity_report(load(spark, data_dir))


def growth_by_month(d: Dictionary) -> DataFrame:
    """Entries created per calendar month and class; how many are still local or back-stamped."""
    return (
        d.terminologicals.where(F.col("created_at").isNotNull())
        .groupBy(F.date_trunc("month", F.col("created_at")).cast("timestamp_ntz").alias("month"), "terminology_class")
        .agg(
            F.count(F.lit(1)).cast("long").alias("created"),
            F.count_if(F.col("ext_id").isNull()).cast("long").alias("still_local"),
            F.count_if(F.col("updated_at") < F.col("created_at")).cast("long").alias("updated_before_created"),
        )
    )


ENTRY_GROWTH_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month, terminology_class,
       CAST(COUNT(*) AS BIGINT) AS created,
       CAST(COUNT(*) FILTER (WHERE ext_id IS NULL) AS BIGINT) AS still_local,
       CAST(COUNT(*) FILTER (WHERE updated_at < created_at) AS BIGINT) AS updated_before_created
FROM terminologicals WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""


def entry_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries created each month per class, and how many of them are still local."""
    return growth_by_month(load(spark, data_dir))


def backlog(d: Dictionary) -> DataFrame:
    """Local entries (no registry ID) per class and language: total, claimable, oldest."""
    known_langs = bounded_broadcast(d.languages.select(F.col("id").alias("language_id")).distinct()).withColumn(
        "_lang", F.lit(True)
    )
    return (
        d.terminologicals.where(F.col("ext_id").isNull())
        .join(known_langs, "language_id", "left")
        .groupBy("terminology_class", "language_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("entries"),
            F.count_if(F.col("organization_id").isNull() & F.col("_lang").isNotNull()).cast("long").alias("claimable"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


LOCAL_ENTRIES_BACKLOG_SQL = """
SELECT t.terminology_class, t.language_id, CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(*) FILTER (WHERE t.organization_id IS NULL
            AND t.language_id IN (SELECT id FROM languages)) AS BIGINT) AS claimable,
       MIN(t.created_at) AS oldest_created_at
FROM terminologicals t WHERE t.ext_id IS NULL
GROUP BY t.terminology_class, t.language_id
"""


def local_entries_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local entries still waiting for registry IDs, by class and language."""
    return backlog(load(spark, data_dir))


def deprecation(d: Dictionary) -> DataFrame:
    """Live, deprecated and unflagged terms and definitions per concept type name and class.

    Unresolved links give a null type name; a concept or type id stored twice counts once (lowest row).
    """
    per_concept = (
        d.terminologicals.where(F.col("terminology_class").isin(*LIVE_CLASSES))
        .groupBy("concept_id", "terminology_class")
        .agg(
            F.count_if(_is_false("is_deprecated")).alias("live"),
            F.count_if(F.col("is_deprecated").eqNullSafe(F.lit(True))).alias("deprecated"),
            F.count_if(F.col("is_deprecated").isNull()).alias("unflagged"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    concepts = first_per_key(d.concepts, ["id"], ["is_deprecated", "concept_type_id"], ["is_deprecated", "concept_type_id"])
    concepts = concepts.select(
        F.col("id").alias("concept_id"), F.col("is_deprecated").alias("c_flag"), "concept_type_id"
    )
    types = bounded_broadcast(
        first_per_key(d.concept_types, ["id"], ["name"], ["name"]).select(
            F.col("id").alias("concept_type_id"), F.col("name").alias("type_name")
        )
    )
    joined = per_concept.join(concepts, "concept_id", "left").join(types, "concept_type_id", "left")
    return joined.groupBy("type_name", "terminology_class").agg(
        F.sum("live").cast("long").alias("live"),
        F.sum("deprecated").cast("long").alias("deprecated"),
        F.sum("unflagged").cast("long").alias("unflagged"),
        F.sum(F.when(F.col("c_flag").eqNullSafe(F.lit(True)), F.col("n")).otherwise(0)).cast("long").alias(
            "concept_deprecated"
        ),
    )


DEPRECATION_SUMMARY_SQL = """
SELECT ct.name AS type_name, t.terminology_class,
       count(*) FILTER (WHERE t.is_deprecated = false) AS live,
       count(*) FILTER (WHERE t.is_deprecated = true) AS deprecated,
       count(*) FILTER (WHERE t.is_deprecated IS NULL) AS unflagged,
       count(*) FILTER (WHERE c.is_deprecated = true) AS concept_deprecated
FROM terminologicals t
LEFT JOIN concepts c ON t.concept_id = c.id
LEFT JOIN concept_types ct ON c.concept_type_id = ct.id
WHERE t.terminology_class IN ('term', 'definition')
GROUP BY ct.name, t.terminology_class
"""


def deprecation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the dictionary is live, deprecated or unflagged, by concept type and class."""
    return deprecation(load(spark, data_dir))


def coverage_by_language(d: Dictionary) -> DataFrame:
    """Per language: concepts with a live term in it, and concepts without one."""
    n_concepts = d.concepts.select("id").distinct().count()
    concept_ids = d.concepts.select(F.col("id").alias("concept_id")).distinct()
    covered = (
        d.terminologicals.where((F.col("terminology_class") == "term") & _is_false("is_deprecated"))
        .select("concept_id", "language_id")
        .distinct()
        .join(concept_ids, "concept_id", "left_semi")
        .groupBy("language_id")
        .agg(F.count(F.lit(1)).cast("long").alias("covered"))
    )
    langs = first_per_key(d.languages, ["id"], ["code", "name"], ["code", "name"]).select(
        F.col("id").alias("language_id"), "code", "name"
    )
    return (
        langs.join(covered, "language_id", "left")
        .withColumn("covered", F.coalesce(F.col("covered"), F.lit(0)).cast("long"))
        .withColumn("missing", (F.lit(n_concepts) - F.col("covered")).cast("long"))
        .select("language_id", "code", "name", "covered", "missing")
    )


LANGUAGE_COVERAGE_SQL = """
WITH covered AS (
    SELECT t.language_id, count(DISTINCT t.concept_id) AS covered
    FROM terminologicals t
    WHERE t.terminology_class = 'term' AND t.is_deprecated = false AND t.concept_id IN (SELECT id FROM concepts)
    GROUP BY t.language_id
),
all_concepts AS (SELECT count(DISTINCT id) AS n FROM concepts)
SELECT l.id AS language_id, l.code, l.name, coalesce(cv.covered, 0) AS covered,
       (SELECT n FROM all_concepts) - coalesce(cv.covered, 0) AS missing
FROM languages l LEFT JOIN covered cv ON cv.language_id = l.id
"""


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, how many concepts have a live term in it and how many lack one."""
    return coverage_by_language(load(spark, data_dir))


def completeness(d: Dictionary) -> DataFrame:
    """Concepts lacking a live term, a definition or a registry ID."""
    per_concept = (
        d.terminologicals.where(F.col("concept_id").isNotNull())
        .groupBy(F.col("concept_id").alias("id"))
        .agg(
            F.count_if(F.col("terminology_class") == "term").cast("long").alias("terms"),
            F.count_if((F.col("terminology_class") == "term") & _is_false("is_deprecated")).alias("live_terms"),
            F.count_if(F.col("terminology_class") == "definition").alias("definitions"),
        )
    )
    out = d.concepts.select("id", "ext_id").join(per_concept, "id", "left").select(
        "id",
        "ext_id",
        F.coalesce(F.col("terms"), F.lit(0)).cast("long").alias("terms"),
        (F.coalesce(F.col("live_terms"), F.lit(0)) == 0).alias("no_live_term"),
        (F.coalesce(F.col("definitions"), F.lit(0)) == 0).alias("no_definition"),
        (F.col("ext_id").isNull() | (F.length(F.col("ext_id")) == 0)).alias("no_registry_id"),
    )
    return out.where(F.col("no_live_term") | F.col("no_definition") | F.col("no_registry_id"))


CONCEPT_COMPLETENESS_SQL = """
WITH per AS (
  SELECT concept_id AS id,
         COUNT(*) FILTER (WHERE terminology_class = 'term') AS terms,
         COUNT(*) FILTER (WHERE terminology_class = 'term' AND is_deprecated IS FALSE) AS live_terms,
         COUNT(*) FILTER (WHERE terminology_class = 'definition') AS definitions
  FROM terminologicals WHERE concept_id IS NOT NULL GROUP BY concept_id
), x AS (
  SELECT c.id, c.ext_id, CAST(coalesce(p.terms, 0) AS BIGINT) AS terms,
         coalesce(p.live_terms, 0) = 0 AS no_live_term,
         coalesce(p.definitions, 0) = 0 AS no_definition,
         (c.ext_id IS NULL OR length(c.ext_id) = 0) AS no_registry_id
  FROM concepts c LEFT JOIN per p ON p.id = c.id
)
SELECT * FROM x WHERE no_live_term OR no_definition OR no_registry_id
"""


def concept_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts that lack a live term or a definition, or have no registry ID."""
    return completeness(load(spark, data_dir))


def labels(d: Dictionary) -> DataFrame:
    """Each concept's display label per language: its preferred live term there.

    Preferred: a registry ID first, then the earliest creation (nulls last), then the lowest id.
    """
    live = d.terminologicals.where(
        (F.col("terminology_class") == "term")
        & F.col("concept_id").isNotNull()
        & F.col("language_id").isNotNull()
        & _is_false("is_deprecated")
    )
    ranked = live.withColumn("_local", F.col("ext_id").isNull())
    best = (
        ranked.groupBy("concept_id", "language_id")
        .agg(
            F.min(
                F.struct(
                    F.col("_local"),
                    F.col("created_at").isNull().alias("_nc"),
                    F.col("created_at"),
                    F.col("id"),
                    F.col("content"),
                )
            ).alias("_w"),
            F.count(F.lit(1)).cast("long").alias("terms"),
        )
    )
    return best.select(
        "concept_id", "language_id", F.col("_w.content").alias("label"), F.col("_w.id").alias("label_id"), "terms"
    )


CONCEPT_LABELS_BY_LANGUAGE_SQL = """
WITH live AS (
  SELECT concept_id, language_id, id, content,
         ROW_NUMBER() OVER (PARTITION BY concept_id, language_id
                            ORDER BY ext_id IS NULL, created_at IS NULL, created_at, id) AS pick,
         COUNT(*) OVER (PARTITION BY concept_id, language_id) AS terms
  FROM terminologicals
  WHERE terminology_class = 'term' AND concept_id IS NOT NULL AND language_id IS NOT NULL
    AND is_deprecated IS FALSE
)
SELECT concept_id, language_id, content AS label, id AS label_id, CAST(terms AS BIGINT) AS terms
FROM live WHERE pick = 1
"""


def concept_labels_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each concept's display label per language."""
    return labels(load(spark, data_dir))
