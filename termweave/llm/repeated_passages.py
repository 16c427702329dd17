"""Removal of passages that occur before, found by rolling hashes at anchors among the text positions.

Two positions have the same rank at a length when the same bytes start there.  Ranks at half the threshold are taken at anchors
only: every string of the threshold's length holds an anchor that depends on its bytes alone, so both copies of a string
have theirs at the same place.  Positions whose rank is unique drop out.  Runs of positions that are copied as a whole are
settled at once; for the others the ranks at the whole threshold are made from pairs of ranks at half of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.hashing import BASE, RollingHash, mix, texts_of
from termweave.llm.tables import read_documents, whole_text
from termweave.session import materialize


def anchors(hashes: RollingHash, size: int, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``threshold`` bytes that share an anchor, for one text of ``size`` bytes.

    An anchor is the place with the smallest rank at half the threshold inside a string, the first such place on a tie.
    Returns each run's first start, its number of strings, the anchor's rank and a hash of all bytes of the run.
    """
    half = threshold // 2
    at = np.arange(size - half + 1)
    ranks = hashes.runs(at, at + half)
    wide, low, reach = threshold - half + 1, ranks, 1
    place = at.astype(np.int32)
    while reach < wide:
        step = min(reach, wide - reach)
        right = low[step:] < low[: len(low) - step]
        place = np.where(right, place[step:], place[: len(place) - step])
        low = np.minimum(low[step:], low[: len(low) - step])
        reach += step
    first = np.flatnonzero(np.diff(place, prepend=-1))
    count = np.diff(np.append(first, len(place)))
    return first, count, ranks[place[first]], hashes.runs(first, first + count + threshold - 1)


def runs_of(docs: DataFrame, threshold: int) -> DataFrame:
    """(rank, content, doc_id, start, strings): the runs of all texts of at least ``threshold`` bytes."""

    def run(batches):
        for batch in batches:
            for texts in texts_of(batch.column(1), size=1):
                if len(texts.data) >= threshold:
                    first, count, rank, content = anchors(RollingHash(texts.data), len(texts.data), threshold)
                    doc = np.full(len(first), batch.column(0)[texts.first].as_py(), dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rank.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                        ["rank", "content", "doc_id", "start", "strings"],
                    )

    return docs.mapInArrow(run, "rank long, content long, doc_id long, start int, strings int")


def ranked(docs: DataFrame, places: DataFrame, threshold: int) -> DataFrame:
    """(doc_id, start, rank): the rank at the whole threshold of every place in the runs ``places``.

    It stands for the pair of ranks at half the threshold, of the place itself and of the one where its second half starts.
    """

    def run(batches):
        for batch in batches:
            for texts, doc, runs in zip(texts_of(batch.column(1), size=1), batch.column(0), batch.column(2)):
                first, count = (runs.values.field(i).to_numpy() for i in (0, 1))
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                hashes = RollingHash(texts.data)
                half = -(-threshold // 2)
                first, second = (hashes.runs(start + i, start + i + half) for i in (0, threshold - half))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), doc.as_py(), dtype=np.int64)), pa.array(start.astype(np.int32)), pa.array(mix(first * BASE + second).view(np.int64))],
                    ["doc_id", "start", "rank"],
                )

    own = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    return docs.join(own, "doc_id").select("doc_id", "text", "runs").mapInArrow(run, "doc_id long, start int, rank long")


def sifted(runs: DataFrame) -> DataFrame:
    """(copied, doc_id, start, strings): what the sorted runs tell about copies, in one shuffle.

    The runs are sorted by rank, content and place over all partitions, so that a rank with a large share of the runs is spread
    over many tasks.  ``copied`` runs repeat the one before them as a whole.  The others stand for their content and are compared
    string by string with those of the same rank; runs alone in their rank are left out.  At a partition's edges, where
    the neighbours aren't known, a run always stands for itself, which costs a few comparisons and changes no result.
    """
    order = ["rank", "content", "doc_id", "start"]
    schema = "copied boolean, doc_id long, start int, strings int"

    def rows(copied, doc, start, strings):
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), copied)), *map(pa.array, (doc, start, strings))], ["copied", "doc_id", "start", "strings"])

    def run(batches):
        last, known, held = None, None, [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)]
        for batch in batches:
            if not batch.num_rows:
                continue
            rank, content, *place = (c.to_numpy() for c in batch.columns)
            known = rank[0] if last is None else known
            again = np.append(last == (rank[0], content[0]), (rank[1:] == rank[:-1]) & (content[1:] == content[:-1]))
            last = rank[-1], content[-1]
            yield rows(True, *(x[again] for x in place))
            # `held` is a run that is so far alone in its rank; `known` is a rank that has shown more than one
            held = [np.concatenate([x, y[~again]]) for x, y in zip(held, (rank, *place))]
            if len(held[0]):
                equal = held[0][1:] == held[0][:-1]
                several = np.append(equal, False) | np.append(False, equal) | (held[0] == known)
                yield rows(False, *(x[several] for x in held[1:]))
                known = held[0][-1] if several[-1] else None
                held = [x[-1:] if not several[-1] else x[:0] for x in held]
        yield rows(False, *held[1:])

    return runs.repartitionByRange(*order).sortWithinPartitions(*order).select(*order, "strings").mapInArrow(run, schema)


def later(places: DataFrame) -> DataFrame:
    """The (doc_id, start) of all places that aren't the first of their rank, from one sort over all partitions.

    A partition can't tell whether its first place has one before it, so these are compared with the partitions' last ranks.
    """
    order = ["rank", "doc_id", "start"]

    def run(batches):
        part, last = TaskContext.get().partitionId(), None

        def rows(kind, rank, doc, start):
            same = [np.full(len(doc), x, dtype=np.int32) for x in (kind, part)]
            return pa.RecordBatch.from_arrays([*map(pa.array, (*same, rank, doc, start))], ["kind", "part", *order])

        for batch in batches:
            if batch.num_rows:
                rank, doc, start = (c.to_numpy() for c in batch.columns)
                if last is None:
                    yield rows(1, rank[:1], doc[:1], start[:1])
                again = np.append(last is not None and last[0][0] == rank[0], rank[1:] == rank[:-1])
                yield rows(0, np.zeros(again.sum(), dtype=np.int64), doc[again], start[again])
                last = rank[-1:], doc[-1:], start[-1:]
        if last is not None:
            yield rows(2, *last)

    schema = "kind int, part int, rank long, doc_id long, start int"
    found = materialize(places.repartitionByRange(*order).sortWithinPartitions(*order).select(*order).mapInArrow(run, schema))
    ends = found.where("kind = 2").groupBy("rank").agg(F.min("part").alias("before"))
    edges = found.where("kind = 1").join(ends, "rank").where("before < part")
    return found.where("kind = 0").select("doc_id", "start").unionByName(edges.select("doc_id", "start"))


def merged(first: np.ndarray, count: np.ndarray, threshold: int) -> Iterator[tuple[int, int]]:
    """Byte spans covered by the strings that start at ``first`` and the ``count - 1`` places after it."""
    order = np.argsort(first)
    begin, end = first[order], np.maximum.accumulate((first + count + threshold - 1)[order])
    new = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
    return zip(begin[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist())


def remove_repeats(docs: DataFrame, threshold: int = 100, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``threshold`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or earlier in the same document; overlapping copies count, and strings are
    judged on the texts as given.  Reads ``doc_id`` (taken as unique) and ``text``, ignores other columns, and returns per row:
    doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if ``with_text``, the bytes that are left.  Null counts as empty;
    shorter texts and rows without doc_id stay whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    known = texts.where("doc_id is not null")
    found = materialize(sifted(runs_of(known, threshold)))
    places = materialize(ranked(known, found.where("not copied"), threshold))
    again = found.where("copied").select("doc_id", "start", "strings").unionByName(later(places).withColumn("strings", F.lit(1)))
    copied = again.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))

    def cut(batches):
        for batch in batches:
            out = [[], [], [], [], []]
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                kept, at, removed, spans = [], 0, 0, 0
                if runs.is_valid:
                    for a, b in merged(*(runs.values.field(i).to_numpy().astype(np.int64) for i in (0, 1)), threshold):
                        kept.append(data[at:a])
                        at, removed, spans = b, removed + b - a, spans + 1
                kept = b"".join([*kept, data[at:]])
                for column, value in zip(out, (len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept)):
                    column.append(value)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()][: 4 + with_text]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, out, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_text]
            )

    return texts.join(copied, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 100 bytes and more that documents repeat, removed from all but their first place."""
    return remove_repeats(read_documents(spark, data_dir))
