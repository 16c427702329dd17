"""Merged registry IDs and re-pointed links, on a small made-up dictionary and on a synced one."""

from __future__ import annotations

import pytest

from termweave.plans.common import accepted_dump, load
from termweave.plans.merge import LINKS, merge_rows
from termweave.plans.sync import ENTRY_COLUMNS, sync_dump
from termweave.session import materialize
from termweave.sources.schemas import DICTIONARY_SCHEMAS
from termweave.sources.tables import Dictionary


def dictionary_of(spark, **rows) -> Dictionary:
    return Dictionary(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in DICTIONARY_SCHEMAS.items()})


def test_links_follow_the_row_that_stays(spark):
    d = dictionary_of(
        spark,
        languages=[{"id": 1, "ext_id": "L"}, {"id": 2, "ext_id": "L"}, {"id": 3, "ext_id": ""}, {"id": 4, "ext_id": ""}],
        concept_types=[{"id": 7, "ext_id": "T"}, {"id": 5, "ext_id": "T"}],
        concepts=[{"id": 1, "ext_id": "C", "concept_type_id": 7}, {"id": 2, "ext_id": "C", "concept_type_id": 99}, {"id": 3, "ext_id": None, "concept_type_id": 5}],
        terminologicals=[
            {"id": 10, "ext_id": "X", "terminology_class": "term", "concept_id": 2, "language_id": 2},
            {"id": 11, "ext_id": "X", "terminology_class": "term", "concept_id": 3, "language_id": 1},
            {"id": 12, "ext_id": "X", "terminology_class": "definition", "concept_id": 1, "language_id": None},
            {"id": 13, "ext_id": None, "terminology_class": "abbreviation", "term_id": 11, "language_id": 4},
            {"id": 14, "ext_id": None, "terminology_class": "abbreviation", "term_id": 88, "language_id": 2},
        ],
    )
    result = merge_rows(d)
    assert sorted(map(tuple, result.merged.collect()), key=str) == [
        ("concept_types", None, "T", 1, 2), ("concepts", None, "C", 1, 2), ("languages", None, "L", 1, 3), ("terminologicals", "term", "X", 1, 1),
    ]
    after = result.dictionary
    assert sorted((e.id, e.concept_id, e.language_id, e.term_id) for e in after.terminologicals.collect()) == [
        (10, 1, 1, None), (12, 1, None, None), (13, None, 4, 10), (14, None, 1, 88),
    ]
    assert sorted((c.id, c.concept_type_id) for c in after.concepts.collect()) == [(1, 5), (3, 5)]
    assert sorted(r.id for r in after.languages.collect()) == [1, 3, 4]
    assert merge_rows(after).merged.count() == 0


def test_whole_rows_join_only_once(spark):
    d = dictionary_of(
        spark,
        terminologicals=[{"id": i, "ext_id": "X", "terminology_class": "term", "term_id": 2, "concept_id": 5, "language_id": 1} for i in (1, 2)],
        concepts=[{"id": i, "ext_id": "C"} for i in (4, 5)],
    )
    entries = merge_rows(d).dictionary.terminologicals
    assert [(e.id, e.term_id, e.concept_id, e.language_id) for e in entries.collect()] == [(1, 1, 4, 1)]
    assert entries._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_synced_dictionary_keeps_its_links(spark, table_dir):
    synced = sync_dump(load(spark, table_dir), materialize(accepted_dump(spark, table_dir))).dictionary
    synced = Dictionary(**{name: materialize(t) for name, t in synced.with_tables(terminologicals=synced.terminologicals.select(ENTRY_COLUMNS)).tables().items()})
    before = {name: {r.id: r.asDict() for r in t.collect()} for name, t in synced.tables().items()}
    result = merge_rows(synced)
    after = {name: {r.id: r.asDict() for r in t.collect()} for name, t in result.dictionary.tables().items()}
    removed = sum(len(before[n]) - len(after[n]) for n in before)
    assert removed == sum(r.removed for r in result.merged.collect()) > 0
    for name, column, target in LINKS:
        for i, row in after[name].items():
            old = before[target].get(before[name][i][column])
            new = after[target].get(row[column])
            assert (old is None) == (new is None) and (old is None or old["ext_id"] == new["ext_id"]), (name, column, i)
            if old is None:
                assert row[column] == before[name][i][column]
