"""Matching dump rows with the dictionary, on rows written out here."""

from __future__ import annotations

from pyspark.sql import functions as F

from termweave.plans.sync import (
    TEXTS, each_entry, match_counts, match_stored, narrow_dump, number_inserts, resolve_known, run_sync, sync_dump, with_stored_entries,
)
from termweave.sources.schemas import DICTIONARY_SCHEMAS, DUMP_COLUMNS, USED_DUMP_COLUMNS
from termweave.sources.tables import Dictionary


def _table(spark, name, rows):
    schema = DICTIONARY_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_known_rows_come_with_every_match_and_new_rows_once(spark):
    term = {"terminology_class": "term", "content": "x", "is_deprecated": False}
    tables = {name: [] for name in DICTIONARY_SCHEMAS} | {
        # C1 is stored twice
        "concepts": [{"id": 1, "ext_id": "C1"}, {"id": 2, "ext_id": "C1"}, {"id": 3, "ext_id": "C2"}, {"id": 4}],
        "terminologicals": [
            term | {"id": 10, "ext_id": "T1"}, term | {"id": 11, "ext_id": "T3"}, term | {"id": 12, "ext_id": "T3"},
            term | {"id": 13, "ext_id": "D2", "terminology_class": "definition", "is_deprecated": True},
        ],
    }
    d = Dictionary(**{name: _table(spark, name, rows) for name, rows in tables.items()})
    given = [("T1", "C1", None), ("T2", "C2", "D2"), ("T3", "C9", None), ("T4", None, "D2")]
    dump = spark.createDataFrame(given, "term_id string, concept_id string, definition_id string")
    dump = dump.select([c if c in dump.columns else F.lit(f"{c} text").alias(c) for c in USED_DUMP_COLUMNS])

    known, new = match_stored(dump, d)
    found = known.select("term_id", "id_concept", "stored_term_id", "stored_definition_id", "stored_definition_flag", "term_content").collect()
    assert sorted(map(tuple, found)) == [
        ("T1", 1, 10, None, None, "term_content text"), ("T1", 2, 10, None, None, "term_content text"), ("T2", 3, None, 13, True, "term_content text"),
    ]
    # a stored term of an unknown concept doesn't repeat the row
    assert sorted(r.term_id for r in new.collect()) == ["T3", "T4"]
    assert set(new.columns) == set(USED_DUMP_COLUMNS)


def test_an_id_on_many_rows_and_entries_is_matched_without_pairs(spark):
    entry = {"terminology_class": "definition", "ext_id": "D1", "content": "x"}
    tables = {name: [] for name in DICTIONARY_SCHEMAS} | {
        "concepts": [{"id": 1, "ext_id": "C1"}],
        # D1 is stored 20 times: 15 live, 3 deprecated, 2 without a flag
        "terminologicals": [entry | {"id": i, "is_deprecated": False if i <= 15 else True if i <= 18 else None} for i in range(1, 21)],
        "languages": [{"id": 1, "ext_id": "L"}, {"id": 2, "ext_id": "L"}],
        "organizations": [{"id": 1, "ext_id": "O"}, {"id": 2, "ext_id": "O"}, {"id": 3, "ext_id": "O"}],
    }
    d = Dictionary(**{name: _table(spark, name, rows) for name, rows in tables.items()})
    # 30 rows carry D1, the first of them as deprecated
    given = [(f"T{i}", "C1", "D1", "1" if i == 0 else "0", "L", "O", "O") for i in range(30)]
    columns = "term_id string, concept_id string, definition_id string, definition_is_deprecated string, language_id string, definition_organization_id string, term_organization_id string"
    dump = spark.createDataFrame(given, columns)
    dump = dump.select([c if c in dump.columns else F.lit(None).cast("string").alias(c) for c in USED_DUMP_COLUMNS])

    known, _ = match_counts(dump, d)
    assert known.count() == 30
    assert known.select("stored_definition_entries", "stored_definition_live", "stored_definition_deprecated").distinct().collect() == [(20, 15, 3)]

    # the steps still give a row for each combination of matches: 2 languages, 3 owners of the term and 3 of the definition
    result = sync_dump(d, dump)
    resolved = resolve_known(with_stored_entries(known, d.terminologicals), d)
    assert resolved.count() == 30 * 20 * 2 * 3 * 3
    assert result.steps["insert_known_terms"].count() == 30 * 20 * 2 * 3 * 3
    staged = {tuple(r) for r in result.staged.groupBy("id", "is_deprecated").count().collect()}
    assert staged == {(i, True, 18) for i in range(1, 16)} | {(i, False, 29 * 18) for i in range(16, 19)}
    metrics = {r.metric: r.value for r in result.metrics().collect()}
    assert metrics["definitions_staged"] == result.staged.count() == 15 * 18 + 3 * 29 * 18
    assert metrics["terms_added_known"] == 30 * 20 * 2 * 3 * 3 and metrics["terms_staged"] == 0
    assert {tuple(r) for r in result.steps["apply_flag_changes"].select("id", "is_deprecated").collect()} == {(i, i <= 15) for i in range(1, 19)}


def test_an_insert_is_one_row_until_its_entries_are_made(spark):
    rows = [("a", [1, 2], [7, 8, 9], 2), ("b", [3], None, 1), ("c", [1, 2], [7], 1)]
    inserts = spark.createDataFrame(rows, "content string, language_id array<long>, organization_id array<long>, _times long")
    numbered, last = number_inserts(inserts, 100)
    assert numbered.count() == 3
    entries = each_entry(numbered).collect()
    pairs = [("a", lang, org) for lang in (1, 2) for org in (7, 8, 9)] * 2 + [("b", 3, None), ("c", 1, 7), ("c", 2, 7)]
    assert sorted(((e.content, e.language_id, e.organization_id) for e in entries), key=str) == sorted(pairs, key=str)
    assert len({e.id for e in entries}) == len(entries) and all(100 < e.id <= last for e in entries)


def test_only_names_of_missing_dimensions_travel_with_the_dump(spark):
    tables = {name: [] for name in DICTIONARY_SCHEMAS} | {
        # L1 is stored twice
        "languages": [{"id": 1, "ext_id": "L1"}, {"id": 2, "ext_id": "L1"}, {"id": 3}],
        "organizations": [{"id": 1, "ext_id": "O1"}],
        "concept_types": [{"id": 1, "ext_id": "K1"}],
    }
    d = Dictionary(**{name: _table(spark, name, rows) for name, rows in tables.items()})
    ids = ["term_id", "language_id", "concept_type_id", "term_organization_id", "definition_organization_id"]
    dump = spark.createDataFrame([("T1", "L1", "K1", "O1", "O2"), ("T2", "L2", "K2", "O2", "O1"), ("T3", None, None, None, None)], ids)
    dump = dump.select([c if c in ids else F.lit(f"{c} text").alias(c) for c in USED_DUMP_COLUMNS])
    narrow = narrow_dump(dump, d)
    assert narrow.columns == USED_DUMP_COLUMNS
    rows = {r.term_id: r for r in narrow.collect()}
    assert len(rows) == narrow.count() == 3
    names = ["language_code", "country_code", "language_name", "concept_type_name", "term_organization_name", "definition_organization_name"]
    assert [c for c in names if rows["T1"][c] is not None] == ["definition_organization_name"]
    assert [c for c in names if rows["T2"][c] is not None] == names[:5]
    assert all(r.term_content == "term_content text" for r in rows.values())


def test_a_sync_gives_the_same_rows_without_the_texts_nobody_reads(spark, tmp_path):
    tables = {name: [] for name in DICTIONARY_SCHEMAS} | {
        "concepts": [{"id": 1, "ext_id": "C1"}],
        "terminologicals": [{"id": 1, "ext_id": "T1", "terminology_class": "term", "content": "old", "is_deprecated": False}],
        "languages": [{"id": 1, "ext_id": "L"}],
    }
    for name, rows in tables.items():
        _table(spark, name, rows).write.parquet(str(tmp_path / name))
    given = {"language_id": "L", "term_organization_id": "O", "concept_type_id": "K", "definition_organization_id": "O"} | {c: f"{c} text" for c in TEXTS}
    rows = [
        given | {"term_id": "T1", "concept_id": "C1", "term_is_deprecated": "1", "definition_id": "D1"}, given | {"term_id": "T2", "concept_id": "C1"},
        given | {"term_id": "T3", "concept_id": "C2", "definition_id": "D3", "abbreviation_id": "A3"},
    ]
    schema = ", ".join(f"{c} string" for c in DUMP_COLUMNS)
    spark.createDataFrame([tuple(r.get(c) for c in DUMP_COLUMNS) for r in rows], schema).write.parquet(str(tmp_path / "registry_dump"))

    whole, part = run_sync(spark, str(tmp_path)), run_sync(spark, str(tmp_path), texts=("term_content",))
    assert sorted(map(tuple, part.metrics().collect())) == sorted(map(tuple, whole.metrics().collect()))
    for step, found in whole.steps.items():
        assert part.steps[step].count() == found.count(), step
    for step in ("insert_known_terms", "insert_new_concept_terms"):
        assert [r.content for r in part.steps[step].collect()] == [r.content for r in whole.steps[step].collect()] == ["term_content text"]
    for step in ("insert_known_definitions", "insert_new_concept_definitions"):
        assert [r.content for r in whole.steps[step].collect()] == ["definition_content text"]
        assert [r.content for r in part.steps[step].collect()] == [None]
