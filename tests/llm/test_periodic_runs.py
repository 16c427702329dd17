"""Periodic runs against a direct search for every period.  The texts are invented for the tests."""

from __future__ import annotations

import random

from termweave.llm.periodic_runs import LEAST_REPEATS, LEAST_WORDS, collapse_runs, document_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying all periods at all places; the smallest period of a stretch counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // LEAST_REPEATS + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def periodic_words(r: random.Random) -> list[str]:
    """Words from a small or large stock, with up to three stretches made periodic."""
    stock = [f"w{i}" for i in range(r.choice([1, 2, 3, 60]))]
    words = [r.choice(stock) for _ in range(r.choice([1, 5, 6, 20, 90, 700]))]
    for _ in range(r.randint(0, 3)):
        start = r.randrange(len(words))
        period = 1 + r.randrange((len(words) - start) // 4 + 1)
        for i in range(start, r.randint(start, len(words))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_a_direct_search(spark):
    r = random.Random(5)
    texts = [periodic_words(r) for _ in range(400)]
    rows = [(i, r.choice([" ", "\n", "\t "]).join(w)) for i, w in enumerate(texts)]
    got = {x.doc_id: x for x in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    for i, words in enumerate(texts):
        expected = every_run(words)
        repeated = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert [tuple(run) for run in got[i].runs] == expected
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_odd_rows(spark):
    long = " ".join(f"x{i % 5000}" for i in range(100_000))
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t ", 0), (4, "a a a a a", 0), (5, "a a a a a a", 0), (5, "a a a a a a", 0), (None, "b c b c b c b c", 0), (6, long, 0), (7, "a a a a a a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    runs = {x.doc_id: ([tuple(run) for run in x.runs], x.collapsed[:20]) for x in got}
    assert runs[1] == runs[2] == runs[3] == ([], "")
    assert runs[4] == ([], "a a a a a")
    assert runs[5] == ([(0, 6, 1)], "a")
    assert runs[None] == ([(0, 8, 2)], "b c")
    assert runs[6][0] == [(0, 100_000, 5000)]
    assert runs[7][0] == []
    assert collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    # twice the exponent 6, then a weaker run
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b y c d c d c d c d c"), (2, "none")], "doc_id long, text string")
    one, two = sorted(document_runs(docs).collect())
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 0, 6, 1, 6000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
