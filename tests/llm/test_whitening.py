"""Whitened vectors against numpy on the same integers.  The vectors are invented for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from termweave.llm.whitening import shared_bits, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def vector_rows(vectors: np.ndarray) -> list[tuple]:
    return [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]


def test_products_of_any_size_are_exact():
    values = np.random.default_rng(1).integers(0, 1 << 40, (130, 5))
    exact = values.astype(object).T @ values.astype(object)
    assert (np.triu(shared_bits(values, 40, object)) == np.triu(exact)).all()
    small = values % 1000
    assert (np.triu(shared_bits(small, 10, np.int64)) == np.triu(small.T @ small)).all()


def test_components_equal_the_direct_way(spark):
    r = np.random.default_rng(2)
    vectors = (r.standard_normal((700, 12)) * np.linspace(1, 3, 12) + 4).astype(np.float32)
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 12, ""), (903, [float("nan")] * 12, ""), (904, [float("-inf")] * 12, "")]
    got = whiten(spark.createDataFrame(vector_rows(vectors) + odd, SCHEMA).repartition(4), most=8).toPandas()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    variances, axes = np.linalg.eigh((n * x - sums).T.astype(float) @ (n * x - sums) / n**3)
    assert len(got) == 8 * n and set(got.n) == {n}
    for k in range(1, 9):
        one = got[got.component == k].sort_values("vec_id")
        expected = (x - sums / n) @ axes[:, -k] / np.sqrt(variances[-k])
        assert min(abs(one.whitened - expected).max(), abs(one.whitened + expected).max()) < 1e-9
        assert (one.deviation.to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all()
        assert one.explained.iloc[0] == pytest.approx(variances[-k] / variances.sum())
    assert got.identity_error.max() < 1e-9


def test_large_entries_lose_nothing(spark):
    vectors = np.array([[3e9, 1.0], [-3e9, 2.0], [0.0, 5.0]])
    got = whiten(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    # squared distances beyond a long are null; the row at the middle keeps its own
    assert {x.vec_id: x.deviation for x in got} == {0: None, 1: None, 2: (3 * 5 * 1024 - 8 * 1024) ** 2}
    assert got[0].identity_error < 1e-4


def test_rows_without_directions(spark):
    rows = vector_rows(np.ones((3, 4)))
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame(rows[:1], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    # repeated rows count twice; two different points span one direction
    rows = [(1, [0.0, 1.0], ""), (1, [0.0, 1.0], ""), (2, [1.0, 0.0], "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((x.vec_id, x.component, x.n) for x in got) == {(1, 1, 3): 2, (2, 1, 3): 1}
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))
