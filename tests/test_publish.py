"""Publishing: a stopped run is invisible, a rerun publishes once, and readers can be taken back to any version."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from termweave.plans.backfill import  publish_not_found
from termweave.plans.common import feed_rows, load
from termweave.plans.sync import publish_sync
from termweave.sources import publish
from termweave.sources.tables import read_dump_table
from tests.conftest import canonical

DAY = dt.timedelta(days=1)


@pytest.fixture
def given(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    return load(spark, data_dir), read_dump_table(spark, data_dir), feed_rows(spark, data_dir)


def test_stopped_run_publishes_nothing_and_rerun_equals_a_clean_run(spark, given, tmp_path):
    d, dump, _ = given
    resumed_root, clean_root = str(tmp_path / "resumed"), str(tmp_path / "clean")
    with pytest.raises(publish.RunStopped):
        publish_sync(spark, d, dump, resumed_root, stop_after_tables=3)
    assert publish.current_version(spark, resumed_root) is None
    assert publish.read_run_log(spark, resumed_root).count() == 0

    run_id = publish_sync(spark, d, dump, resumed_root)
    again = publish_sync(spark, d, dump, resumed_root)
    clean_id = publish_sync(spark, d, dump, clean_root)
    assert run_id == again == clean_id

    def entries(root):
        # ids and the links made of them are free; registry IDs, texts and times are not
        return canonical(publish.read_run_table(spark, root, run_id, "terminologicals").drop("id", "tsv_content", "term_id", "concept_id", "organization_id", "language_id").collect())

    assert entries(resumed_root) == entries(clean_root)
    log = publish.read_run_log(spark, resumed_root)
    assert log.count() == 11 and log.select("id").distinct().count() == 11
    assert publish.published_runs(spark, resumed_root).where(F.col("run_id") == run_id).count() == 1
    quarantined = publish.read_run_table(spark, resumed_root, run_id, "quarantined_dump_rows")
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_a_report_replaces_the_one_before(spark, given, tmp_path):
    d, _, feed = given
    root = str(tmp_path / "report")
    publish_not_found(spark, d, feed, root, dt.datetime(2026, 3, 1))
    publish_not_found(spark, d, feed.limit(0), root, dt.datetime(2026, 3, 2))
    current = publish.current_version(spark, root)
    assert current.version == 2 and current.counts == [("items_not_found", 0)]
    assert publish.read_run_table(spark, root, current.run_id, "not_found_report").count() == 0
