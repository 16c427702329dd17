"""Concept type suggestion, checked on held-out concepts of a small built dictionary."""

from __future__ import annotations

import datetime as dt

from termweave.plans.suggest import suggest_types
from termweave.sources.schemas import DICTIONARY_SCHEMAS
from termweave.sources.tables import Dictionary

T0 = dt.datetime(2020, 1, 1)


def _dictionary(spark, concepts, entries, types):
    def frame(name, rows):
        schema = DICTIONARY_SCHEMAS[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        return spark.createDataFrame(full, schema)

    return Dictionary(
        concepts=frame("concepts", concepts),
        terminologicals=frame("terminologicals", entries),
        languages=frame("languages", [{"id": 1, "ext_id": "L1", "name": "es"}]),
        organizations=frame("organizations", [{"id": 1, "ext_id": "O1", "name": "org"}]),
        concept_types=frame("concept_types", types),
    )


def test_held_out_concepts_get_the_type_of_their_words(spark):
    types = [{"id": 10, "ext_id": "CT-A", "name": "hydraulics", "code": "01"},
             {"id": 20, "ext_id": "CT-B", "name": "electronics", "code": "02"}]
    hydraulic = ["válvula de presión", "bomba hidráulica", "cilindro de presión", "válvula de bola"]
    electric = ["resistor de carbono", "diodo zener", "condensador cerámico", "diodo de carbono"]
    concepts, entries, next_id = [], [], 1
    for i in range(40):
        for type_id, texts in ((10, hydraulic), (20, electric)):
            cid = len(concepts) + 1
            concepts.append({"id": cid, "concept_type_id": type_id, "created_at": T0})
            for text in (texts[i % 4], texts[(i + 1) % 4]):
                entries.append({"id": next_id, "terminology_class": "term", "content": text, "concept_id": cid, "language_id": 1})
                next_id += 1
    # Held out: no type; accents and case differ from the training text.
    held = {1001: (10, "VALVULA de Presion"), 1002: (20, "Diodo ZENER"), 1003: (20, "condensador cerámico y resistor")}
    for cid, (_, text) in held.items():
        concepts.append({"id": cid, "concept_type_id": None, "created_at": T0})
        entries.append({"id": next_id, "terminology_class": "definition", "content": text, "concept_id": cid, "language_id": 1})
        next_id += 1
    # Odd rows: a concept with only a null text, and an abbreviation (not learned from).
    concepts.append({"id": 1004, "concept_type_id": None, "created_at": T0})
    entries.append({"id": next_id, "terminology_class": "term", "content": None, "concept_id": 1004, "language_id": 1})
    entries.append({"id": next_id + 1, "terminology_class": "abbreviation", "content": "diodo", "term_id": 1, "language_id": 1})
    d = _dictionary(spark, concepts, entries, types)
    got = {r.concept_id: (r.concept_type_id, r.concept_type_name, r.word_count) for r in suggest_types(d).collect()}
    assert {cid: got[cid][0] for cid in held} == {cid: t for cid, (t, _) in held.items()}
    assert got[1002][1] == "electronics"
    # No words: the prior decides; both types are equally frequent, so the lowest id wins.
    assert got[1004] == (10, "hydraulics", 0)
    assert set(got) == {1001, 1002, 1003, 1004}


def test_no_typed_concepts_gives_no_suggestions(spark):
    d = _dictionary(spark, [{"id": 1, "created_at": T0}], [{"id": 1, "terminology_class": "term", "content": "x", "concept_id": 1}], [])
    assert suggest_types(d).count() == 0
