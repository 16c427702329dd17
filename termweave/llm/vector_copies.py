"""Near-duplicate vectors: learned binary codes, multi-index Hamming tables, exact reranking.

Iterative quantisation learns rotations after which the signs of a vector's coordinates make balanced binary codes.  The
codes are cut into chunks, each chunk being the key of one table; vectors that agree in some chunk up to one bit are
compared by their whole codes and then by the cosine of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.components import link_components
from termweave.session import materialize

#: Rotations, each giving 64 bits, and bits per chunk (so eight tables).
ROTATIONS, CHUNK = 2, 16
#: Vectors that the rotations are learned from, chosen by a hash of their id.
SAMPLE = 10_000
#: Codes of a pair at cosine 0.93 differ in 15 of 128 bits on average, with a standard deviation of 4; this is five above.
MOST_BITS = 36


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Projection to at most 64 dimensions whose signs lose least: principal axes, then alternating codes and rotation."""
    axes = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)[2][:64].T
    flat = vectors @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (u @ v).T
    return axes @ turn


def with_codes(vectors: DataFrame, rotations: dict[int, list[np.ndarray]]) -> DataFrame:
    """Add ``codes``, one 64-bit code per rotation, to (vec_id, label, vector, copies).

    Vectors of a length that the sample hadn't are coded by random projections.
    """

    def run(batches):
        for batch in batches:
            codes = np.zeros((batch.num_rows, ROTATIONS), dtype=np.int64)
            lengths = batch.column("vector").value_lengths().to_numpy()
            values, bounds = batch.column("vector").flatten().to_numpy(), np.append(0, np.cumsum(lengths))
            for n in np.unique(lengths):
                own = np.flatnonzero(lengths == n)
                x = values[bounds[own][:, None] + np.arange(n)]
                for k in range(ROTATIONS):
                    turn = rotations[n][k] if n in rotations else np.random.default_rng(k).standard_normal((n, 64))
                    bits = np.zeros((len(own), 64), dtype=np.uint8)
                    bits[:, : turn.shape[1]] = x @ turn > 0
                    codes[own, k] = np.packbits(bits, axis=1).view(np.int64)[:, 0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], [*batch.schema.names, "codes"]
            )

    return vectors.mapInArrow(run, "vec_id long, label int, vector array<double>, copies long, codes array<long>")


def cosine_links(pairs: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose vectors, of length 1, have a dot product of at least ``least``."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = (batch.column(i).flatten().to_numpy() for i in (2, 3))
                lengths = batch.column(2).value_lengths().to_numpy()
                dots = np.add.reduceat(x * y, np.append(0, np.cumsum(lengths)[:-1]))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(dots >= least))

    one = vectors.select("vec_id", "vector")
    both = pairs.join(one.withColumnsRenamed({"vec_id": "a", "vector": "va"}), "a").join(
        one.withColumnsRenamed({"vec_id": "b", "vector": "vb"}), "b"
    )
    return both.select("a", "b", "va", "vb").mapInArrow(run, "a long, b long")


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Reads ``vec_id``, ``embedding`` and ``label``, ignores other columns, and returns one row per vector: vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable, its own if it has no link) and kept (it is that one).

    Vectors that are null, empty, all zero or hold a null or a non-finite number, and vectors without label, link with nothing;
    nor do vectors of different lengths.  Equal vectors enter the search once, with their count, so a vector that
    occurs very often costs one row.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = (
        given.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite)
        .withColumn("_norm", norm).where("_norm > 0")
        .select("vec_id", "label", F.transform("vector", lambda x: x / F.col("_norm")).alias("vector"))
    )
    usable = materialize(usable)
    single = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    sample = single.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    rotations = {}
    for n in {len(v) for v in sample}:
        own = np.array([v for v in sample if len(v) == n])
        rotations[n] = [learn_rotation(own, seed) for seed in range(ROTATIONS)]
    coded = materialize(with_codes(single.select("vec_id", "label", "vector", "copies"), rotations))

    chunks = [
        F.shiftright(F.col("codes")[k], shift).bitwiseAND((1 << CHUNK) - 1).cast("int") for k in range(ROTATIONS) for shift in range(0, 64, CHUNK)
    ]
    length = F.size("vector").alias("length")
    filed = coded.select("vec_id", "label", length, "codes", F.posexplode(F.array(*chunks)).alias("table", "chunk"))
    flips = F.explode(F.array(F.lit(0), *[F.lit(1 << i) for i in range(CHUNK)])).alias("flip")
    asked = filed.select("*", flips).withColumn("chunk", F.col("chunk").bitwiseXOR(F.col("flip"))).drop("flip")
    differing = sum((F.bit_count(F.col("x.codes")[k].bitwiseXOR(F.col("y.codes")[k])) for k in range(ROTATIONS)), F.lit(0))
    key = ["label", "length", "table", "chunk"]
    pairs = (
        asked.alias("x").join(filed.alias("y"), key).where((F.col("x.vec_id") < F.col("y.vec_id")) & (differing <= MOST_BITS))
        .select(F.col("x.vec_id").alias("a"), F.col("y.vec_id").alias("b")).distinct()
    )
    links = materialize(cosine_links(pairs, coded, least))

    copies = coded.select("vec_id", "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(copies.withColumnRenamed("vec_id", "b"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    groups = link_components(links, "a", "b")
    single = (
        coded.select("label", "vector", "copies", F.col("vec_id").alias("a"))
        .join(linked, "a", "left").join(groups.withColumnRenamed("node", "a"), "a", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "a").alias("component_id"))
    )
    found = usable.join(single, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return (
        given.select("vec_id").join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings: cosine 0.93 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
