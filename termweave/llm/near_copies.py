"""Near-duplicate documents: an LSH forest over min-hash signatures, confirmed on whole shingle sets.

Each document's set of word shingles is hashed and summarised by min-hashes.  The min-hashes are cut
into several *trees*; in every tree the documents are sorted by their path (the tree's min-hashes in
a row), so that similar documents come to stand next to each other.  Neighbours that share a long
enough prefix become candidates.  The prefix that a pair really shares depends on how crowded the
region is: in a sparse region neighbours share just the shortest allowed prefix, in a crowded one the
nearest neighbours share a deep one.  Candidates are confirmed by the exact Jaccard similarity of their
whole sets.

A window of neighbours can't see all of a crowded region: an original with a thousand edited copies is often
more than a window away from the copy that is similar to it alone.  Documents which stay outside their region's
largest group are therefore compared with the whole region, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.hashing import BASE, RollingHash, mix, texts_of
from termweave.llm.tables import read_documents
from termweave.operators.components import link_components
from termweave.operators.joins import bounded_broadcast
from termweave.session import discard, materialize

TREES = 16
DEPTH = 8
#: Min-hashes that neighbours must share.  A pair at similarity 0.85 shares 4 in one of 16 trees with
#: probability 0.99999, one at 0.8 with 0.9998.
SHORTEST_PREFIX = 4
#: Neighbours that each document is compared with in each tree's order, on either side.
NEIGHBOURS = 6
#: Candidates whose signatures agree less than the threshold by this much are not confirmed: over four
#: standard errors of the estimate from ``TREES * DEPTH`` min-hashes.
ESTIMATE_SLACK = 0.15
#: Documents and bytes of shingle sets in one block of a crowded region.
BLOCK_ROWS, BLOCK_BYTES = 1024, 16 << 20
#: Ids of documents to confirm that are sent to every task: a few tens of megabytes.
WANTED_IDS = 2_000_000

_rng = np.random.default_rng(7)
_FACTORS = (_rng.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)[:, None]
_LANES = np.array([[int(BASE) * (2 * i + 1) % 2**64] for i in range(64)], dtype=np.uint64)[:, 0]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` lower-cased words.

    A text with fewer words gives one hash of all of them, a text without words an empty set.
    """
    for texts in texts_of(column, lower=True):
        starts, ends, first = texts.words()
        words = RollingHash(texts.data).runs(starts, ends)
        runs = sum((words[i : len(words) - width + 1 + i] * _LANES[i] for i in range(1, width)), words[: max(0, len(words) - width + 1)] * _LANES[0]) if len(words) >= width else words[:0]
        runs = mix(runs.copy())
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield mix(np.array([np.sum(words[a:b] * _LANES[: b - a]) + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """``TREES * DEPTH`` min-hashes of a set that isn't empty; very large sets are taken in pieces."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(best, (low[None, i : i + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=best)
    return best


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, minima): size, 128-bit identity and min-hashes of each set."""

    def run(batches):
        for batch in batches:
            sizes, a, b, minima = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                a.append(int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0)
                b.append(int(np.sum(s * s).view(np.int64)) if len(s) else 0)
                minima.append(signature(s).astype(">u4").tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(minima, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "minima"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, minima binary"
    )


def forest_rows(sketches: DataFrame) -> DataFrame:
    """(region, tree, path, doc_id): one row per document and tree; a region is a tree with the shortest prefix, ``path`` the min-hashes after it."""
    step = 4 * DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    return (
        sketches.select("doc_id", "minima", tree.alias("tree"))
        .select("doc_id", "tree", F.substring("minima", F.col("tree") * step + 1, F.lit(step)).alias("path"))
        .select(
            F.xxhash64("tree", F.substring("path", 1, 4 * SHORTEST_PREFIX)).alias("region"),
            "tree", F.substring("path", 4 * SHORTEST_PREFIX + 1, step).alias("path"), "doc_id",
        )
    )


def neighbours(rows: DataFrame, reach: int = NEIGHBOURS) -> DataFrame:
    """Distinct pairs (a, b), a < b, of documents at most ``reach`` places apart in a region's sorted order.

    The rows are sorted over all partitions by ranges, so a region that holds a large share of them is
    spread over many tasks.  Each partition also reports its first and last rows, and pairs across two
    partitions are made from those.
    """
    parts = max(8, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = ["region", "path", "doc_id"]

    def run(batches):
        part, seen, head, held = TaskContext.get().partitionId(), 0, [], None

        def pack(kind, region, a, b):
            n = len(a)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, kind, np.int32)), pa.array(np.full(n, part, np.int32)), pa.array(region), pa.array(a), pa.array(b)],
                ["kind", "part", "region", "a", "b"],
            )

        for batch in batches:
            region, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if held is not None:
                region, doc = np.concatenate([held[0], region]), np.concatenate([held[1], doc])
            known = 0 if held is None else len(held[0])
            if seen < reach:
                n = min(reach - seen, len(region) - known)
                places = np.arange(seen, seen + n)
                yield pack(1, region[known : known + n], doc[known : known + n], places)
            seen += len(region) - known
            for k in range(1, reach + 1):
                i = np.arange(max(known - k, 0), len(region) - k)
                i = i[(region[i] == region[i + k]) & (i + k >= known)]
                if len(i):
                    x, y = doc[i], doc[i + k]
                    yield pack(0, region[i], np.minimum(x, y), np.maximum(x, y))
            held = region[-reach:], doc[-reach:]
        if held is not None:
            yield pack(2, *held, np.arange(len(held[0]) - 1, -1, -1))

    scanned = materialize(
        rows.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("region", "doc_id")
        .mapInArrow(run, "kind int, part int, region long, a long, b long")
    )
    inside = scanned.where("kind = 0").select("a", "b")
    tails = scanned.where("kind = 2").select((F.col("part") + 1).alias("part"), "region", F.col("a").alias("x"), F.col("b").alias("i"))
    heads = scanned.where("kind = 1").select("part", "region", F.col("a").alias("y"), F.col("b").alias("j"))
    across = (
        tails.join(heads, ["part", "region"])
        .where(F.col("i") + F.col("j") + 1 <= reach)
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )
    return inside.unionByName(across).where("a <> b").distinct()


def _agreement(left: pa.Array, right: pa.Array) -> np.ndarray:
    both = [np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint8).reshape(-1, TREES * DEPTH) for x in (left, right)]
    return (both[0] == both[1]).mean(axis=1)


def brief_signatures(sketches: DataFrame) -> DataFrame:
    """(doc_id, minima) with the last byte of each min-hash: a quarter of the size to shuffle.

    Equal min-hashes have equal last bytes, so the agreement of two documents is never below that of their whole min-hashes.
    """

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                last = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)[:, 3::4]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in last], pa.binary())], ["doc_id", "minima"])

    return sketches.select("doc_id", "minima").mapInArrow(run, "doc_id long, minima binary")


def estimated(pairs: DataFrame, brief: DataFrame, least: float) -> DataFrame:
    """(a, b, estimate) for the pairs whose brief signatures agree in at least a share ``least`` of their places."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                share = _agreement(batch.column(2), batch.column(3))
                keep = pa.array(share >= least)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(share)], ["a", "b", "estimate"]).filter(keep)

    both = pairs.join(brief.withColumnsRenamed({"doc_id": "a", "minima": "ma"}), "a").join(
        brief.withColumnsRenamed({"doc_id": "b", "minima": "mb"}), "b"
    )
    return both.select("a", "b", "ma", "mb").mapInArrow(run, "a long, b long, estimate double")


def packed(shingles: np.ndarray) -> bytes:
    """A sorted set with the upper 48 bits of each hash, which tell two sets' members apart as well and take less to shuffle."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(value: pa.BinaryScalar) -> np.ndarray:
    held = np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(-1, 6)
    whole = np.zeros((len(held), 8), dtype=np.uint8)
    whole[:, 2:] = held
    return whole.view(">u8")[:, 0].astype(np.uint64)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= ``percent`` * union over their whole sets."""

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = unpacked(x), unpacked(y)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.select("a", "b").join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "sa"}), "a").join(
        sets.withColumnsRenamed({"doc_id": "b", "shingles": "sb"}), "b"
    )
    return both.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the whole hashed sets of the documents in ``wanted``, packed.

    Few documents have a candidate, so their ids go to the texts; only more than ``WANTED_IDS`` of them make the texts be shuffled.
    """

    def run(batches):
        for batch in batches:
            sets = [packed(s) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(bounded_broadcast(wanted, WANTED_IDS), "doc_id", "left_semi")
    return texts.mapInArrow(run, "doc_id long, shingles binary")


def crowds(rows: DataFrame, reach: int = NEIGHBOURS) -> DataFrame:
    """(region, tree, doc_id) in the regions that hold more documents than a window compares."""
    large = rows.groupBy("region").count().where(F.col("count") > reach + 1).select("region")
    return rows.select("region", "tree", "doc_id").join(large, "region")


def links_across(crowd: DataFrame, groups: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(in_a, in_b): groups that a link joins between documents of one crowded region.

    Each region's largest group is left as it is; the documents outside it are compared with all of the region.
    Both sides are dealt into blocks of bounded size, and every pair of blocks is a task's work of its own.  Pairs
    are made inside the task only, and just the joined groups leave it.
    """
    placed = crowd.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "region", "tree", "doc_id", F.coalesce("component", "doc_id").alias("own")
    )
    held = placed.join(sketches.select("doc_id", "n_shingles"), "doc_id").groupBy("region", "own").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("load")
    )
    blocks = lambda n, load: F.ceil(F.greatest(n / BLOCK_ROWS, 8 * load / BLOCK_BYTES)).cast("int")
    mixed = (
        held.groupBy("region")
        .agg(F.max_by(F.struct("own", "n", "load"), F.struct("n", "own")).alias("main"), F.sum("n").alias("n"), F.sum("load").alias("load"))
        .where(F.col("n") > F.col("main.n"))
        .select(
            "region",
            F.col("main.own").alias("main"),
            blocks(F.col("n") - F.col("main.n"), F.col("load") - F.col("main.load")).alias("few"),
            blocks(F.col("n"), F.col("load")).alias("many"),
        )
    )
    rows = materialize(placed.join(mixed, "region").withColumn("outside", F.col("own") != F.col("main")))
    full = sketches.select("doc_id", "minima").join(sets, "doc_id")
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["region", "i", "j", "tree", "doc_id", "own", "outside", "minima", "shingles"]
    asking = rows.where("outside").withColumn("i", block("few")).withColumn("j", every("many")).join(full, "doc_id").select(columns)
    asked = rows.withColumn("j", block("many")).withColumn("i", every("few")).join(full, "doc_id").select(columns).toDF(*columns)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = set()
        if left.num_rows and right.num_rows:
            tree = left["tree"][0].as_py()
            (xs, x_own, x_minima, x_sets), (ys, y_own, y_minima, y_sets) = (
                (
                    t["doc_id"].to_numpy(),
                    t["own"].to_numpy(),
                    np.frombuffer(b"".join(t["minima"].to_pylist()), dtype=np.uint32).reshape(-1, TREES * DEPTH),
                    [unpacked(v) for v in t["shingles"]],
                )
                for t in (left, right)
            )
            sizes, twice = np.array([len(s) for s in y_sets]), right["outside"].to_numpy()
            for x, own, minima, shingles in zip(xs, x_own, x_minima, x_sets):
                n = len(shingles)
                near = np.flatnonzero(
                    (y_own != own) & ~(twice & (ys < x)) & (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n))
                )
                same = y_minima[near] == minima
                share = same.mean(axis=1)
                # a pair that also meets in an earlier tree is compared there
                met = same.reshape(-1, TREES, DEPTH)[:, :tree, :SHORTEST_PREFIX].all(axis=2).any(axis=1)
                for k in np.argsort(-share):
                    if share[k] < percent / 100 - ESTIMATE_SLACK:
                        break
                    y = near[k]
                    if not met[k] and (own, y_own[y]) not in found:
                        common = len(np.intersect1d(shingles, y_sets[y], assume_unique=True))
                        if 100 * common >= percent * (n + sizes[y] - common):
                            found.add((own, y_own[y]))
        return pa.table({"in_a": pa.array([a for a, _ in found], pa.int64()), "in_b": pa.array([b for _, b in found], pa.int64())})

    key = ["region", "i", "j"]
    return asking.groupBy(key).cogroup(asked.groupBy(key)).applyInArrow(run, "in_a long, in_b long")


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text`` (any other columns are ignored) and returns one row per document:
    doc_id, n_shingles, component_id (smallest doc_id reachable over links, its own if it has none) and
    kept (it is that smallest one).  Words are runs without ASCII white space, A-Z in lower case.

    Null, empty and white-space texts have an empty set and link with nothing.  Documents with equal sets
    are linked at once and only the smallest doc_id among them enters the search, so any number of copies
    costs one row.  Rows that repeat a doc_id share one document's fate; a row without doc_id is returned with
    a null component and kept.

    The confirming runs in passes: first each document with its most similar candidate, then those candidates
    whose groups are still apart, and the documents of crowded regions outside their region's largest group.  So a
    group of k near copies costs about k comparisons instead of k².
    """
    signed = materialize(sketch(docs, width))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"))
    twins = materialize(
        filled.select("doc_id", "set_a", "set_b", "n_shingles")
        .join(sets, ["set_a", "set_b", "n_shingles"])
        .where("doc_id <> first")
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    )
    single = materialize(
        filled.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n_shingles", "minima").dropDuplicates(["doc_id"])
    )
    sizes = materialize(signed.select("doc_id", "n_shingles"))
    discard(signed)
    forest = forest_rows(single)
    likely = materialize(estimated(neighbours(forest), brief_signatures(single), percent / 100 - ESTIMATE_SLACK))
    crowd = materialize(crowds(forest))
    members = materialize(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(crowd.select("doc_id")).distinct())
    shingles = materialize(whole_sets(docs, members, width))
    if not sizes.groupBy("doc_id").count().where("doc_id is not null and count > 1").isEmpty():
        # only rows that repeat a doc_id make this shuffle of whole sets necessary
        shingles = materialize(shingles.dropDuplicates(["doc_id"]))

    best = likely.groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a"))
    links = materialize(confirmed(best, shingles, percent).unionByName(twins))
    groups = link_components(links, "a", "b")
    side = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"in_{c}"))
    apart = materialize(
        likely.join(side("a"), "a", "left")
        .join(side("b"), "b", "left")
        .select("a", "b", F.coalesce("in_a", "a").alias("in_a"), F.coalesce("in_b", "b").alias("in_b"))
        .where("in_a <> in_b")
        .join(best, ["a", "b"], "left_anti")
    )
    # groups that a further link joins are merged as wholes, by their smallest documents
    bridges = confirmed(apart, shingles, percent).join(apart, ["a", "b"]).select("in_a", "in_b")
    bridges = bridges.unionByName(links_across(crowd, groups, single, shingles, percent))
    merged = link_components(bridges, "in_a", "in_b")
    for done in (single, members, shingles, crowd, likely):
        discard(done)
    merged = merged.select(F.col("node").alias("own"), F.col("component").alias("merged"))
    return (
        sizes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("own"))
        .join(merged, "own", "left")
        .select("doc_id", "n_shingles", F.coalesce("merged", "own").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: sets of three-word shingles, similarity 0.85 or more."""
    return near_copy_groups(read_documents(spark, data_dir), width=3, percent=85)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: of each group of near copies (five-word shingles, 0.8 or more) one document stays."""
    groups = near_copy_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)
