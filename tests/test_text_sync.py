"""Texts taken over from the registry, the ID request, and the accuracy of suggested types.  Small rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from termweave.plans.common import load
from termweave.plans.id_request import REGISTRY_ID_REQUEST_SQL, id_request
from termweave.plans.suggest import concept_type_suggestion_accuracy
from tests.conftest import canonical, duck


def test_id_request_equals_sql(spark, table_dir):
    got = id_request(load(spark, table_dir)).collect()
    assert got and canonical(got) == canonical(duck(table_dir).execute(REGISTRY_ID_REQUEST_SQL).fetchall())


def test_suggested_types_beat_the_commonest(spark, data_root):
    rows = concept_type_suggestion_accuracy(spark, os.path.join(data_root, "sf0.01")).collect()
    held, correct = sum(r.held_out for r in rows), sum(r.correct for r in rows)
    commonest = max(rows, key=lambda r: r.learned_from)
    assert held >= 200 and correct >= 2 * commonest.held_out
    assert all(r.correct <= min(r.held_out, r.suggested) for r in rows) and sum(r.suggested for r in rows) == held
