"""Streaming load checks: any batch sizes and restarts give what the batch validator gives."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from termweave.sources.schemas import DUMP_COLUMNS
from termweave.sources.validate import validate_dump
from termweave.streaming.dump_deliveries import retracted_rows, take_deliveries
from termweave.streaming.dump_stream import decision_log, dump_stream_validate, run_dump_stream, stream_validation


def _dump_row(term_id, **values):
    row = {c: None for c in DUMP_COLUMNS}
    row.update(term_id=term_id, concept_id="C-1", language_id="L-1", term_content=f"text {term_id}",
               concept_is_deprecated="0")
    row.update(values)
    return row


def _write(folder, name, rows):
    table = pa.table({c: pa.array([r[c] for r in rows], pa.string()) for c in DUMP_COLUMNS})
    pq.write_table(table, os.path.join(folder, name))


def _rows(df):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in df.collect())


def test_dump_stream_matches_batch_across_batches_and_restart(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    files = [
        [_dump_row("T1"), _dump_row("T2"), _dump_row("T2")],                   # exact copy in one file
        [_dump_row("T3"), _dump_row(None), _dump_row("T4", concept_is_deprecated="maybe")],
        [_dump_row("T2"), _dump_row("T5", language_id="x" * 101)],            # copy in a later file
        [_dump_row("T3", term_content="text T3 changed"), _dump_row("T6", concept_is_deprecated=" TRUE ")],
        [_dump_row("T1"), _dump_row("T7", concept_is_deprecated=None), _dump_row(None)],
    ]
    state_root = str(tmp_path / "state")
    for i, rows in enumerate(files[:3]):
        _write(source, f"part-{i}.parquet", rows)
    state = run_dump_stream(spark, str(source), state_root, files_per_trigger=1)
    accepted, _ = stream_validation(spark, state)
    assert sorted(r.term_id for r in accepted.collect()) == ["T1", "T2", "T3"]

    # More files arrive; the rerun resumes from the saved progress.  T3 now has a differing copy.
    for i, rows in enumerate(files[3:], start=3):
        _write(source, f"part-{i}.parquet", rows)
    state = run_dump_stream(spark, str(source), state_root, files_per_trigger=2)
    accepted, quarantined = stream_validation(spark, state)

    everything = spark.read.parquet(str(source))
    batch_accepted, batch_quarantined = validate_dump(everything)
    assert _rows(accepted) == _rows(batch_accepted)
    assert _rows(quarantined) == _rows(batch_quarantined)
    assert sorted(r.term_id for r in accepted.collect()) == ["T1", "T2", "T6", "T7"]
    reasons = {(r.term_id, r.reason) for r in quarantined.collect()}
    assert reasons == {(None, "null_key"), ("T3", "duplicate_key"), ("T4", "bad_flag"), ("T5", "too_long")}
    # Every input row landed once: nothing lost or repeated by the restart.
    assert spark.read.parquet(os.path.join(state_root, "landing")).count() == sum(len(f) for f in files)


def test_deliveries_name_what_they_take_back(spark, tmp_path):
    source, state = tmp_path / "dump", str(tmp_path / "state")
    # T2 and T5 get a differing row later, T4 at once; T6 is invalid from the start
    deliveries = {
        1: [_dump_row("T1"), _dump_row("T2"), _dump_row("T4"), _dump_row("T4", term_content="other"), _dump_row("T6", concept_is_deprecated="x")],
        3: [_dump_row("T1"), _dump_row("T2"), _dump_row("T5"), _dump_row(None), _dump_row("T6")],
        4: [_dump_row("T2", term_content=""), _dump_row("T2", term_content=None), _dump_row("T4")],
        7: [_dump_row("T5", term_content="other"), _dump_row("T2", term_content="third")],
    }
    # later deliveries may come first, and each call goes on where the last one ended
    for numbers in ([3], [1, 7], [4]):
        for n in numbers:
            (source / f"batch={n}").mkdir(parents=True)
            _write(source / f"batch={n}", "part.parquet", deliveries[n])
        take_deliveries(spark, str(source), state, files_per_trigger=1)
    assert sorted(tuple(r) for r in retracted_rows(spark, state).collect()) == [("T2", 1, 4), ("T5", 3, 7)]


def test_dump_stream_of_stored_odd_table_matches_batch(spark, data_root, tmp_path):
    state = run_dump_stream(spark, os.path.join(data_root, "odd"), str(tmp_path / "state"), file_glob="registry_dump.parquet")
    accepted, quarantined = stream_validation(spark, state)
    raw = spark.read.parquet(os.path.join(data_root, "odd", "registry_dump.parquet"))
    batch_accepted, batch_quarantined = validate_dump(raw)
    assert accepted.exceptAll(batch_accepted).count() == 0 and batch_accepted.exceptAll(accepted).count() == 0
    assert quarantined.exceptAll(batch_quarantined).count() == 0 and batch_quarantined.exceptAll(quarantined).count() == 0


def test_a_table_stored_as_a_folder_streams_whole(spark, data_root, tmp_path):
    given = spark.read.parquet(os.path.join(data_root, "odd", "registry_dump.parquet"))
    given.repartition(3).write.parquet(str(tmp_path / "registry_dump.parquet"))
    accepted = dump_stream_validate(spark, str(tmp_path))
    assert accepted.count() == validate_dump(given)[0].count() > 0


def test_feed_stream_backfill_equals_batch_backfill(spark, table_dir, tmp_path):
    import random

    from termweave.plans.backfill import backfill_ids
    from termweave.plans.common import load
    from termweave.sources.publish import read_current_dictionary
    from termweave.sources.schemas import FEED_COLUMNS
    from termweave.streaming.feed_stream import publish_feed_stream, run_feed_stream, streamed_not_found

    feed = pq.read_table(os.path.join(table_dir, "id_feed.parquet")).select(FEED_COLUMNS).to_pylist()
    random.Random(3).shuffle(feed)
    # One made-up row with an over-long ID: it is listed as such and still takes part.
    feed.append({c: None for c in FEED_COLUMNS} | {"ext_term_id": "T" * 51, "term_content": "made up"})
    source = tmp_path / "feed"
    source.mkdir()
    chunks = [feed[i::5] for i in range(5)]

    def write(i):
        table = pa.table({c: pa.array([r[c] for r in chunks[i]], pa.string()) for c in FEED_COLUMNS})
        pq.write_table(table, os.path.join(source, f"feed-{i}.parquet"))

    d = load(spark, table_dir)
    state_root = str(tmp_path / "state")
    for i in range(2):
        write(i)
    run_feed_stream(spark, d, str(source), state_root, files_per_trigger=1)
    for i in range(2, 5):
        write(i)
    state = run_feed_stream(spark, d, str(source), state_root, files_per_trigger=2)
    store = str(tmp_path / "store")
    publish_feed_stream(spark, d, state, store)
    _, published = read_current_dictionary(spark, store)

    batch = backfill_ids(d, spark.read.parquet(str(source)))
    cols = ["id", "ext_id", "organization_id", "is_deprecated", "updated_at", "concept_id", "content"]
    assert _rows(published.terminologicals.select(cols)) == _rows(batch.dictionary.terminologicals.select(cols))
    assert _rows(published.concepts) == _rows(batch.dictionary.concepts)
    assert _rows(streamed_not_found(spark, state)) == _rows(batch.not_found.select(streamed_not_found(spark, state).columns))
    assert spark.read.parquet(os.path.join(state_root, "quarantine")).count() == 1


def test_the_stream_keeps_no_texts(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    _write(source, "dump.parquet", [_dump_row(f"T{i}", term_content="long text " * 500) for i in range(300)])
    state = run_dump_stream(spark, str(source), str(tmp_path / "state"))
    decisions = decision_log(spark, state)
    kept = decisions.selectExpr("octet_length(to_json(struct(*))) n").agg({"n": "max"}).first()[0]
    assert decisions.count() == 300 and kept < 300
