"""Domain-neutral building blocks: surrogate keys, per-key winners, keyed updates, unpivot."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from termweave.operators.keys import assign_ids, first_per_key, unique_lookup
from termweave.operators.update import update_from
from termweave.session import materialize, temporary_cuts


def test_assign_ids_are_dense_and_settled(spark):
    base = spark.createDataFrame([(f"k{i % 2900:05d}",) for i in range(3000)], "k string")
    for parts in (1, 3, 11):
        numbered, last = assign_ids(base.repartition(parts), 100)
        rows = sorted(tuple(r) for r in numbered.collect())
        assert last == 3100 and sorted(i for _, i in rows) == list(range(101, 3101))
        assert [k for k, _ in rows] == sorted(r.k for r in base.collect())
        # reading again, in other pieces or after a shuffle, finds the same ids
        assert rows == sorted(tuple(r) for r in numbered.repartition(5, "k").collect())


def test_assign_ids_empty_input(spark):
    empty = spark.createDataFrame([], "k string")
    numbered, last = assign_ids(empty, 42)
    assert numbered.count() == 0 and last == 42


def test_cuts_end_with_their_block(spark):
    kept = materialize(spark.range(3))
    with temporary_cuts():
        inside = materialize(kept.withColumn("b", kept.id + 1))
        assert inside.count() == 3
        files = inside.inputFiles()
    assert kept.count() == 3
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)


def test_first_per_key_nulls_last_and_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(2000)] + [("hot", None, "vnull"), ("cold", None, "only")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["o"], ["v"]).collect()}
    assert got == {"hot": "v0", "cold": "only"}


def test_unique_lookup_drops_ambiguous_keys(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, v int")
    assert sorted(tuple(r) for r in unique_lookup(df, "k", "v").collect()) == [("a", 1)]


def test_update_from_can_set_null_and_keeps_other_rows(spark):
    target = spark.createDataFrame([(1, True, "x"), (2, False, "y"), (3, None, "z")], "id long, f boolean, t string")
    changes = spark.createDataFrame([(1, None), (3, True)], "id long, f boolean")
    got = sorted(tuple(r) for r in update_from(target, changes, "id", ["f"]).collect())
    assert got == [(1, None, "x"), (2, False, "y"), (3, True, "z")]
