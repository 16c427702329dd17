"""Reports, audits and job steps compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from termweave.plans import audits, backfill, reports, sync
from tests.conftest import canonical, duck

CASES = {
    "concept_type_census": (reports.concept_type_census, reports.CONCEPT_TYPE_CENSUS_SQL),
    "language_census": (reports.language_census, reports.LANGUAGE_CENSUS_SQL),
    "organization_activity": (reports.organization_activity, reports.ORGANIZATION_ACTIVITY_SQL),
    "entry_growth_by_month": (reports.entry_growth_by_month, reports.ENTRY_GROWTH_BY_MONTH_SQL),
    "local_entries_backlog": (reports.local_entries_backlog, reports.LOCAL_ENTRIES_BACKLOG_SQL),
    "concept_completeness": (reports.concept_completeness, reports.CONCEPT_COMPLETENESS_SQL),
    "concept_labels_by_language": (reports.concept_labels_by_language, reports.CONCEPT_LABELS_BY_LANGUAGE_SQL),
    "duplicate_dimension_report": (audits.duplicate_dimension_report, audits.DUPLICATE_DIMENSION_REPORT_SQL),
    "duplicate_external_ids": (audits.duplicate_external_ids, audits.DUPLICATE_EXTERNAL_IDS_SQL),
    "dictionary_integrity_check": (audits.dictionary_integrity_check, audits.DICTIONARY_INTEGRITY_CHECK_SQL),
    "homonym_report": (audits.homonym_report, audits.HOMONYM_REPORT_SQL),
    "feed_org_name_conflicts": (audits.feed_org_name_conflicts, audits.FEED_ORG_NAME_CONFLICTS_SQL),
    "feed_rival_offers": (audits.feed_rival_offers, audits.FEED_RIVAL_OFFERS_SQL),
    "deprecation_summary": (reports.deprecation_summary, reports.DEPRECATION_SUMMARY_SQL),
    "language_coverage": (reports.language_coverage, reports.LANGUAGE_COVERAGE_SQL),
    "dump_load_validate": (audits.dump_load_validate, audits.DUMP_LOAD_VALIDATE_SQL),
    "known_dump_rows": (sync.known_dump_rows, sync.KNOWN_DUMP_ROWS_SQL),
    "new_dump_rows": (sync.new_dump_rows, sync.NEW_DUMP_ROWS_SQL),
    "split_feed": (backfill.split_feed, backfill.SPLIT_FEED_SQL),
    "feed_missing_terms_known": (backfill.feed_missing_terms_known, backfill.FEED_MISSING_TERMS_KNOWN_SQL),
    "feed_missing_terms_new": (backfill.feed_missing_terms_new, backfill.FEED_MISSING_TERMS_NEW_SQL),
    "feed_missing_definitions_known": (
        backfill.feed_missing_definitions_known, backfill.FEED_MISSING_DEFINITIONS_KNOWN_SQL
    ),
    "feed_missing_definitions_new": (backfill.feed_missing_definitions_new, backfill.FEED_MISSING_DEFINITIONS_NEW_SQL),
    "feed_missing_abbreviations": (backfill.feed_missing_abbreviations, backfill.FEED_MISSING_ABBREVIATIONS_SQL),
    "not_found_report": (backfill.not_found_report, backfill.NOT_FOUND_REPORT_SQL),
    "concept_flag_sync": (sync.concept_flag_sync, sync.CONCEPT_FLAG_SYNC_SQL),
    "flag_spelling_audit": (audits.flag_spelling_audit, audits.FLAG_SPELLING_AUDIT_SQL),
    "concept_flag_conflicts": (audits.concept_flag_conflicts, audits.CONCEPT_FLAG_CONFLICTS_SQL),
    "unpivot_dump_entries": (audits.unpivot_dump_entries, audits.UNPIVOT_DUMP_ENTRIES_SQL),
    "dump_coverage_summary": (audits.dump_coverage_summary, audits.DUMP_COVERAGE_SUMMARY_SQL),
    "text_drift_report": (audits.text_drift_report, audits.TEXT_DRIFT_REPORT_SQL),
    "feed_load_validate": (audits.feed_load_validate, audits.FEED_LOAD_VALIDATE_SQL),
    "backfill_near_misses": (audits.backfill_near_misses, audits.BACKFILL_NEAR_MISSES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, table_dir, name):
    fn, sql = CASES[name]
    got = canonical(fn(spark, table_dir).collect())
    expected = canonical(duck(table_dir).execute(sql).fetchall())
    assert got == expected
