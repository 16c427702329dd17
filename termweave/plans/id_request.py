"""The list of local entries that a team sends to the registry to get IDs for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.joins import bounded_broadcast
from termweave.plans.common import load
from termweave.sources.tables import Dictionary

REGISTRY_ID_REQUEST_SQL = """
SELECT e.id, e.terminology_class, e.content, l.ext_id AS language_ext_id, l.name AS language_name,
       CASE WHEN e.terminology_class = 'abbreviation' THEN p.concept_id ELSE e.concept_id END AS concept_id,
       c.ext_id AS concept_ext_id, t.name AS concept_type_name, p.ext_id AS parent_ext_id, p.content AS parent_content
FROM terminologicals e
JOIN languages l ON l.id = e.language_id
LEFT JOIN terminologicals p ON e.terminology_class = 'abbreviation' AND p.id = e.term_id
LEFT JOIN concepts c ON c.id = CASE WHEN e.terminology_class = 'abbreviation' THEN p.concept_id ELSE e.concept_id END
LEFT JOIN concept_types t ON t.id = c.concept_type_id
WHERE e.ext_id IS NULL AND e.organization_id IS NULL
  AND ((e.terminology_class IN ('term', 'definition') AND e.term_id IS NULL AND c.id IS NOT NULL)
       OR (e.terminology_class = 'abbreviation' AND e.term_id IS NOT NULL))
"""


def id_request(d: Dictionary) -> DataFrame:
    """Every local entry that a later ID feed could fill, with what the registry needs to place it.

    An abbreviation takes its concept from its parent term.  What a missing or dangling link leads to is null.
    """
    cls, is_abbreviation = F.col("terminology_class"), F.col("terminology_class") == "abbreviation"
    languages = bounded_broadcast(d.languages.select(F.col("id").alias("language_id"), F.col("ext_id").alias("language_ext_id"), F.col("name").alias("language_name")))
    local = d.terminologicals.where(F.col("ext_id").isNull() & F.col("organization_id").isNull()).join(languages, "language_id")
    columns = ["id", "terminology_class", "content", "language_ext_id", "language_name"]
    texts = local.where(cls.isin("term", "definition") & F.col("term_id").isNull()).select(
        *columns, "concept_id", F.lit(None).cast("string").alias("parent_ext_id"), F.lit(None).cast("string").alias("parent_content")
    )
    parents = d.terminologicals.select(F.col("id").alias("term_id"), "concept_id", F.col("ext_id").alias("parent_ext_id"), F.col("content").alias("parent_content"))
    short = local.where(is_abbreviation & F.col("term_id").isNotNull()).select(*columns, "term_id").join(parents, "term_id", "left").drop("term_id")

    types = bounded_broadcast(d.concept_types.select(F.col("id").alias("concept_type_id"), F.col("name").alias("concept_type_name")))
    concepts = d.concepts.select(F.col("id").alias("concept_id"), F.col("ext_id").alias("concept_ext_id"), "concept_type_id", F.lit(True).alias("_stored"))
    placed = texts.unionByName(short).join(concepts, "concept_id", "left").where(is_abbreviation | F.col("_stored"))
    return placed.join(types, "concept_type_id", "left").select(
        *columns, "concept_id", "concept_ext_id", "concept_type_name", "parent_ext_id", "parent_content"
    )


def registry_id_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local entries to send to the registry for new IDs."""
    return id_request(load(spark, data_dir))
