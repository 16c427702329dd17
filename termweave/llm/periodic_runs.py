"""Stretches of words that repeat with a fixed period, and texts with each such run cut to its first period.

A run repeats its period at least four times and counts six words or more.  Short periods are found by comparing every
word with the one a few places on.  Longer periods are found scale by scale: a fingerprint of 2**k words stands at every
word, and only those that are the least of some window of half that length are kept.  Inside a run the windows repeat
with the words, so the same fingerprint is kept again exactly one period later.  Two neighbouring equal fingerprints
are therefore a seed, which a comparison of the words themselves extends to the whole run.  A text of n words takes
time in proportion to n times the number of scales that fit into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.hashing import BASE, mix
from termweave.llm.tables import whole_text

#: A run holds its period at least this often, and at least this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Periods up to this one are found by direct comparison; a power of two.
SHORT = 8
#: Bytes of text that are searched together, at least one whole text.
GROUP = 1 << 22


def sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` over every window of ``width`` values that lies wholly inside, by running results from both block ends."""
    windows = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, values[-1])).reshape(-1, width)
    onward = least.accumulate(blocks, axis=1).ravel()
    back = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(back[:windows], onward[width - 1 : width - 1 + windows])


def minimizers(prints: np.ndarray, width: int) -> np.ndarray:
    """Places whose fingerprint is the least of some window of ``width`` places."""
    lowest = sliding(np.minimum, prints, width)
    # the windows that hold a place are those that start up to width - 1 places before it
    padded = np.concatenate([np.full(width - 1, lowest[0]), lowest, np.full(width - 1, lowest[-1])])
    return np.flatnonzero(sliding(np.maximum, padded, width) == prints)


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays share."""
    most, done, step = min(len(a), len(b)), 0, 64
    while done < most:
        same = a[done : min(done + step, most)] == b[done : min(done + step, most)]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), 2 * step
    return most


def short_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    """(start, end, period) of the runs with periods up to ``SHORT``, by comparing words one period apart."""
    for lag in range(1, SHORT + 1):
        same = np.zeros(len(words[lag:]) + 2, dtype=np.int8)
        same[1:-1] = words[lag:] == words[: len(same) - 2]
        turns = np.flatnonzero(np.diff(same)).reshape(-1, 2)
        turns = turns[turns[:, 1] - turns[:, 0] + lag >= max(LEAST_WORDS, LEAST_REPEATS * lag)]
        yield np.column_stack([turns[:, 0], turns[:, 1] + lag, np.full(len(turns), lag)])


def long_runs(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of the runs with longer periods, from seeds at every scale.

    ``lengths`` holds for each place the number of words of its text: texts too short for a scale are left out of it.
    """
    places = np.arange(len(words))
    prints = mix(words.astype(np.uint64) * BASE)
    width = 1
    while True:
        # prints cover ``width`` words; periods above width // 2 and up to width are sought
        if width > SHORT:
            kept = minimizers(prints, width // 2)
            order = kept[np.argsort(prints[kept], kind="stable")]
            lags = order[1:] - order[:-1]
            seeds = (prints[order[1:]] == prints[order[:-1]]) & (lags > width // 2) & (lags <= width)
            reached: dict[int, int] = {}
            for at, lag in sorted(zip(places[order[:-1][seeds]].tolist(), lags[seeds].tolist())):
                if at >= reached.get(lag, 0):
                    end = at + lag + agreement(words[at:], words[at + lag :])
                    start = at - agreement(words[:at][::-1], words[: at + lag][::-1])
                    reached[lag] = end - lag
                    if end - start >= LEAST_REPEATS * lag:
                        yield start, end, lag
        # whole texts stay or go, so places of one text keep their distances
        long = lengths >= LEAST_REPEATS * (width + 1)
        places, prints, lengths = places[long], prints[long], lengths[long]
        if not len(prints):
            return
        following = np.append(prints[width:], np.arange(width, dtype=np.uint64))
        prints = mix(prints * BASE + following)
        width *= 2


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs as sorted rows (start, end, period), each with its smallest period.

    Texts must be separated by values that occur once.
    """
    long = np.array(list(long_runs(words, lengths)), dtype=np.int64).reshape(-1, 3)
    runs = np.concatenate([*short_runs(words), long])
    # a stretch found with a multiple of its period has the same bounds: the first of equal bounds has the smallest
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Per text its runs and its words without the repetitions."""
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    real = pc.not_equal(flat, "")
    counts = np.diff(np.append(0, np.cumsum(real))[split.offsets.to_numpy()])
    flat = flat.filter(real)
    # one place more for each text: its own closing value keeps runs from crossing into the next text
    closing = np.cumsum(counts + 1) - 1
    words = np.full(len(flat) + len(counts), -1, dtype=np.int64)
    inside = np.ones(len(words), dtype=bool)
    inside[closing] = False
    words[inside] = flat.dictionary_encode().indices.to_numpy()
    words[closing] = len(flat) + np.arange(len(counts))
    runs = find_runs(words, np.repeat(counts, counts + 1))

    owner = np.searchsorted(closing, runs[:, 0])
    begin = closing - counts
    found = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begin[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"]
    )
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 1], -1)
    kept = (np.cumsum(cover)[:-1] == 0) & inside
    left = np.append(0, np.cumsum(kept)[closing])
    rest = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), flat.filter(pa.array(kept[inside])))
    return pa.ListArray.from_arrays(pa.array(bounds), found), pc.binary_join(rest, pa.scalar(" ", pa.large_string()))


def groups(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``GROUP`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + GROUP, side="right")))
        yield texts.slice(first, last - first)
        first = last


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole text, and drop what repeats.

    Reads ``doc_id`` and ``text``, ignores other columns, and returns one row per row: doc_id; ``runs``, an array of
    (start, length, period) counted in words, sorted by start and period; ``collapsed``, the words that no run covers after
    its first period, joined by one space.  Null, empty and blank texts have no runs and an empty ``collapsed``.  Repeated
    rows each get their row; an empty table gives none.
    """

    def run(batches):
        for batch in batches:
            first = 0
            for texts in groups(batch.column(1).cast(pa.large_string())):
                runs, collapsed = search(texts)
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, runs, collapsed.cast(pa.string())], ["doc_id", "runs", "collapsed"])
                first += len(texts)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def strongest(runs: Column) -> Column:
    """The run that repeats most often: greatest length / period, then smallest start and period; null without runs."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"]))
    return F.array_min(ranked)


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, its strongest run, and digests of all runs and of the text left."""
    best = collapse_runs(docs).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
