"""Dump sync steps of known concepts against DuckDB SQL over the stored tables.

Inserted rows get fresh ids, so rows are compared by content with language and owner keys
mapped back to their registry IDs.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from termweave.plans.sync import run_sync
from termweave.sources.validate import ACCEPTED_DUMP_CTE
from tests.conftest import canonical, duck

RESOLVED_KNOWN_SQL = f"""
WITH {ACCEPTED_DUMP_CTE},
known AS (SELECT a.*, c.id AS id_concept FROM accepted_dump a JOIN concepts c ON c.ext_id = a.concept_id),
langs AS (
    SELECT ext_id FROM languages
    UNION ALL
    SELECT language_id FROM (SELECT DISTINCT language_id, language_code, country_code, language_name FROM known) k
    WHERE length(language_id) > 0 AND NOT EXISTS (SELECT 1 FROM languages l WHERE l.ext_id = k.language_id)
),
offers AS (
    SELECT DISTINCT * FROM (
        SELECT 1 AS role, term_organization_id AS ext_id, term_organization_name AS name FROM known
        UNION ALL SELECT 2, definition_organization_id, definition_organization_name FROM known
        UNION ALL SELECT 3, abbreviation_organization_id, abbreviation_organization_name FROM known) x
    WHERE length(ext_id) > 0 AND NOT EXISTS (SELECT 1 FROM organizations o WHERE o.ext_id = x.ext_id)
),
first_role AS (SELECT ext_id, min(role) AS role FROM offers GROUP BY ext_id),
org_ids AS (SELECT ext_id FROM (SELECT ext_id FROM organizations UNION ALL
                                SELECT ext_id FROM (SELECT DISTINCT o.ext_id, o.name FROM offers o
                                                    JOIN first_role f USING (ext_id, role))))
SELECT k.*, o1.ext_id AS term_org, o2.ext_id AS definition_org, o3.ext_id AS abbreviation_org,
       st.id AS stored_term_id, sd.id AS stored_definition_id, sa.id AS stored_abbreviation_id
FROM known k
JOIN langs l ON l.ext_id = k.language_id
LEFT JOIN org_ids o1 ON o1.ext_id = k.term_organization_id
LEFT JOIN org_ids o2 ON o2.ext_id = k.definition_organization_id
LEFT JOIN org_ids o3 ON o3.ext_id = k.abbreviation_organization_id
LEFT JOIN terminologicals st ON st.terminology_class = 'term' AND st.ext_id = k.term_id
LEFT JOIN terminologicals sd ON sd.terminology_class = 'definition' AND sd.ext_id = k.definition_id
LEFT JOIN terminologicals sa ON sa.terminology_class = 'abbreviation' AND sa.ext_id = k.abbreviation_id
"""

EXPECTED = {
    "insert_known_terms": """
        SELECT term_id, term_content, term_originator_reference, coalesce(term_is_deprecated = '1', false),
               language_id, term_org, id_concept, NULL FROM resolved
        WHERE length(term_id) > 0 AND length(term_organization_id) > 0 AND stored_term_id IS NULL""",
    "insert_known_definitions": """
        SELECT definition_id, definition_content, definition_originator_reference,
               coalesce(definition_is_deprecated = '1', false), language_id, definition_org, id_concept, NULL
        FROM resolved
        WHERE length(definition_id) > 0 AND length(definition_organization_id) > 0 AND stored_definition_id IS NULL""",
    "insert_known_abbreviations": """
        SELECT abbreviation_id, abbreviation_content, abbreviation_originator_ref,
               coalesce(abbreviation_is_deprecated = '1', false), language_id, abbreviation_org, NULL, stored_term_id
        FROM resolved
        WHERE length(abbreviation_id) > 0 AND stored_abbreviation_id IS NULL""",
}


def test_known_concept_inserts_match_sql(spark, table_dir):
    result = run_sync(spark, table_dir)
    langs = result.dictionary.languages.select(F.col("id").alias("language_id"), F.col("ext_id").alias("lang_ext"))
    orgs = result.dictionary.organizations.select(F.col("id").alias("organization_id"), F.col("ext_id").alias("org_ext"))
    con = duck(table_dir)
    for name, select in EXPECTED.items():
        rows = (
            result.steps[name]
            .join(langs, "language_id", "left")
            .join(orgs, "organization_id", "left")
            .select("ext_id", "content", "orginator_reference", "is_deprecated", "lang_ext", "org_ext", "concept_id", "term_id")
            .collect()
        )
        sql = f"WITH resolved AS ({RESOLVED_KNOWN_SQL}) {select}"
        assert canonical(rows) == canonical(con.execute(sql).fetchall()), name


# Dimensions grow in two passes: languages and owners named by known rows, then those named by new
# rows (seeing the first pass), plus concept types named by new rows.
RESOLVED_NEW_SQL = f"""
WITH {ACCEPTED_DUMP_CTE},
known AS (SELECT a.* FROM accepted_dump a JOIN concepts c ON c.ext_id = a.concept_id),
new AS (SELECT a.* FROM accepted_dump a WHERE NOT EXISTS (SELECT 1 FROM concepts c WHERE c.ext_id = a.concept_id)),
lang1 AS (
    SELECT ext_id FROM languages
    UNION ALL
    SELECT language_id FROM (SELECT DISTINCT language_id, language_code, country_code, language_name FROM known) k
    WHERE length(language_id) > 0 AND NOT EXISTS (SELECT 1 FROM languages l WHERE l.ext_id = k.language_id)
),
langs AS (
    SELECT ext_id FROM lang1
    UNION ALL
    SELECT language_id FROM (SELECT DISTINCT language_id, language_code, country_code, language_name FROM new) k
    WHERE length(language_id) > 0 AND NOT EXISTS (SELECT 1 FROM lang1 l WHERE l.ext_id = k.language_id)
),
offers1 AS (
    SELECT DISTINCT * FROM (
        SELECT 1 AS role, term_organization_id AS ext_id, term_organization_name AS name FROM known
        UNION ALL SELECT 2, definition_organization_id, definition_organization_name FROM known
        UNION ALL SELECT 3, abbreviation_organization_id, abbreviation_organization_name FROM known) x
    WHERE length(ext_id) > 0 AND NOT EXISTS (SELECT 1 FROM organizations o WHERE o.ext_id = x.ext_id)
),
org1 AS (
    SELECT ext_id FROM organizations
    UNION ALL
    SELECT ext_id FROM (SELECT DISTINCT o.ext_id, o.name FROM offers1 o
                        JOIN (SELECT ext_id, min(role) AS role FROM offers1 GROUP BY ext_id) f USING (ext_id, role))
),
offers2 AS (
    SELECT DISTINCT * FROM (
        SELECT 1 AS role, term_organization_id AS ext_id, term_organization_name AS name FROM new
        UNION ALL SELECT 2, definition_organization_id, definition_organization_name FROM new
        UNION ALL SELECT 3, abbreviation_organization_id, abbreviation_organization_name FROM new) x
    WHERE length(ext_id) > 0 AND NOT EXISTS (SELECT 1 FROM org1 o WHERE o.ext_id = x.ext_id)
),
orgs AS (
    SELECT ext_id FROM org1
    UNION ALL
    SELECT ext_id FROM (SELECT DISTINCT o.ext_id, o.name FROM offers2 o
                        JOIN (SELECT ext_id, min(role) AS role FROM offers2 GROUP BY ext_id) f USING (ext_id, role))
),
types AS (
    SELECT ext_id FROM concept_types
    UNION ALL
    SELECT concept_type_id FROM (SELECT DISTINCT concept_type_id, concept_type_name FROM new) n
    WHERE length(concept_type_id) > 0 AND NOT EXISTS (SELECT 1 FROM concept_types t WHERE t.ext_id = n.concept_type_id)
)
SELECT n.*, o1.ext_id AS term_org, o2.ext_id AS definition_org, o3.ext_id AS abbreviation_org
FROM new n
JOIN langs l ON l.ext_id = n.language_id
JOIN types t ON t.ext_id = n.concept_type_id
LEFT JOIN orgs o1 ON o1.ext_id = n.term_organization_id
LEFT JOIN orgs o2 ON o2.ext_id = n.definition_organization_id
LEFT JOIN orgs o3 ON o3.ext_id = n.abbreviation_organization_id
WHERE length(n.concept_type_id) > 0
"""

NEW_EXPECTED = {
    "insert_new_concept_terms": """
        SELECT term_id, term_content, coalesce(term_is_deprecated = '1', false), language_id, term_org, concept_id
        FROM resolved WHERE length(language_id) > 0 AND length(term_id) > 0 AND length(term_organization_id) > 0""",
    "insert_new_concept_definitions": """
        SELECT definition_id, definition_content, coalesce(definition_is_deprecated = '1', false), language_id,
               definition_org, concept_id
        FROM resolved
        WHERE length(language_id) > 0 AND length(definition_id) > 0 AND length(definition_organization_id) > 0""",
}


def test_new_concept_inserts_match_sql(spark, table_dir):
    result = run_sync(spark, table_dir)
    langs = result.dictionary.languages.select(F.col("id").alias("language_id"), F.col("ext_id").alias("lang_ext"))
    orgs = result.dictionary.organizations.select(F.col("id").alias("organization_id"), F.col("ext_id").alias("org_ext"))
    added = result.steps["create_new_concepts"].select(F.col("id").alias("concept_id"), F.col("ext_id").alias("concept_ext"))
    con = duck(table_dir)
    for name, select in NEW_EXPECTED.items():
        rows = (
            result.steps[name]
            .join(langs, "language_id", "left")
            .join(orgs, "organization_id", "left")
            .join(added, "concept_id", "left")
            .select("ext_id", "content", "is_deprecated", "lang_ext", "org_ext", "concept_ext")
            .collect()
        )
        sql = f"WITH resolved AS ({RESOLVED_NEW_SQL}) {select}"
        assert canonical(rows) == canonical(con.execute(sql).fetchall()), name

    # One concept per registry concept ID, and one per row without one, typed by the lowest term ID's row.
    concepts = result.steps["create_new_concepts"]
    types = result.dictionary.concept_types.select(F.col("id").alias("concept_type_id"), F.col("ext_id").alias("type_ext"))
    got = concepts.join(types, "concept_type_id", "left").select("ext_id", "is_deprecated", "type_ext", "source_term_id")
    want_sql = f"""WITH resolved AS ({RESOLVED_NEW_SQL}),
        keyed AS (SELECT *, coalesce('c:' || concept_id, 't:' || term_id) AS k FROM resolved),
        first_rows AS (SELECT k, min(term_id) AS term_id FROM keyed GROUP BY k)
        SELECT DISTINCT r.concept_id, coalesce(r.concept_is_deprecated = '1', false), r.concept_type_id, r.term_id
        FROM keyed r JOIN first_rows f ON f.k = r.k AND f.term_id = r.term_id"""
    assert canonical(got.collect()) == canonical(con.execute(want_sql).fetchall())


def test_known_only_sync_gives_the_same_known_steps(spark, table_dir):
    full = run_sync(spark, table_dir)
    part = run_sync(spark, table_dir, known_only=True)
    cols = ["ext_id", "terminology_class", "content", "is_deprecated", "language_id", "organization_id", "term_id",
            "concept_id", "created_at"]
    for name in ("insert_known_terms", "insert_known_definitions", "insert_known_abbreviations"):
        assert canonical(part.steps[name].select(cols).collect()) == canonical(full.steps[name].select(cols).collect())
        ids = part.steps[name].select("id").collect()
        assert len({r.id for r in ids}) == len(ids)
    assert canonical(part.staged.collect()) == canonical(full.staged.collect())
    assert canonical(part.steps["apply_flag_changes"].collect()) == canonical(full.steps["apply_flag_changes"].collect())
