"""Whitened embeddings from an exact covariance, summed as bit counts.

Every entry becomes an integer, moved so that its dimension starts at 0.  Bit by bit, 64 vectors are packed into one
word; two dimensions' products then add up from the number of ones that their words share, each count weighted by the
places of its two bits.  These sums have no rounding and don't depend on how the vectors are spread over tasks.
They are centred as integers before the eigenvectors are taken.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries are counted in steps of 1 / STEPS, and OFFSET is added.
STEPS, OFFSET = 1024, 100_000
#: Vectors packed together, a multiple of 64.
BLOCK = 8192


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, point) of the vectors without null or non-finite entries, as integers."""
    doubles = vectors.select("vec_id", F.col(vector).cast("array<double>").alias("v"))
    # NaN counts as greater than infinity
    finite = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return doubles.where(finite & (F.size("v") > 0)).select("vec_id", F.transform("v", lambda c: F.floor(STEPS * c) + OFFSET).alias("point"))


def stacked(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def shared_bits(points: np.ndarray, bits: int, kind: type) -> np.ndarray:
    """Sums of products of all pairs of columns of non-negative integers below 2**bits (upper triangle).

    ``kind`` is the type the sums are kept in: int64, or object for sums of any size.
    """
    n, dims = points.shape
    columns = np.zeros((dims, n + -n % 64), dtype=np.int64)
    columns[:, :n] = points.T
    planes = np.stack([np.packbits(columns >> bit & 1, axis=1).view(np.uint64) for bit in range(bits)], axis=1)
    weights = np.array([1 << bit for bit in range(bits)], dtype=kind)
    sums = np.zeros((dims, dims), dtype=kind)
    for i in range(dims):
        for bit in range(bits):
            ones = np.bitwise_count(planes[i, bit] & planes[i:]).sum(axis=2, dtype=np.int64)
            sums[i, i:] += (ones.astype(kind) @ weights) * weights[bit]
    return sums


@dataclass(frozen=True)
class Whitening:
    """Directions of a set of integer vectors: everything has the size of the dimensions, not of the table."""

    n: int
    sums: list[int]
    #: greatest distance between two entries of one dimension
    span: int
    #: components by falling variance, one per row, and the share each has in the whole variance
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(points: DataFrame) -> Whitening | None:
    """Components of (vec_id, point) over all rows; None without rows or entries."""
    ends = (
        points.select(F.posexplode("point"))
        .groupBy("pos")
        .agg(F.count("col").alias("n"), F.min("col").alias("low"), F.max("col").alias("high"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
        .orderBy("pos")
        .collect()
    )
    if not ends:
        return None
    n, dims = ends[0].n, len(ends)
    if ends[-1].n != n:
        raise ValueError("the vectors have different lengths")
    low = np.array([e.low for e in ends])
    span = max(e.high - e.low for e in ends)
    bits = max(1, span.bit_length())
    kind = np.int64 if n << 2 * bits < 1 << 63 else object

    def scatter(batches):
        sums = np.zeros((dims, dims), dtype=kind)
        for batch in batches:
            moved = stacked(batch.column(0)) - low
            for first in range(0, len(moved), BLOCK):
                sums += shared_bits(moved[first : first + BLOCK], bits, kind)
        i, j = np.triu_indices(dims)
        values = [Decimal(int(s)) for s in sums[i, j]]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(values, pa.decimal128(38, 0))], ["i", "j", "s"])

    products = points.select("point").mapInArrow(scatter, "i int, j int, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s").alias("s"))
    moved = [int(e.total) - n * e.low for e in ends]
    covariance = np.zeros((dims, dims))
    for row in products.collect():
        # an integer until the one division at its end
        covariance[row.i, row.j] = covariance[row.j, row.i] = (n * int(row.s) - moved[row.i] * moved[row.j]) / n**2
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1].T
    # what lies below rounding has no direction of its own
    real = variances > variances.sum() * dims * np.finfo(float).eps
    trace = np.trace(covariance)
    return Whitening(n, [int(e.total) for e in ends], span, axes[real], variances[real], variances[real] / trace if trace else variances[real])


def project(points: DataFrame, fitted: Whitening, most: int) -> DataFrame:
    """(vec_id, deviation, whitened) with up to ``most`` components of each row.

    ``deviation`` is the exact squared distance from the mean, times n squared; null if a long can't hold it.
    """
    n, sums = fitted.n, fitted.sums
    kind = np.int64 if len(sums) * (n * fitted.span) ** 2 < 1 << 63 else object
    scales = (fitted.axes[:most] / np.sqrt(fitted.variances[:most])[:, None]).T

    def run(batches):
        for batch in batches:
            away = n * (stacked(batch.column(1)).astype(kind)) - np.array(sums, dtype=kind)
            squares = [int(s) if s < 1 << 63 else None for s in (away * away).sum(axis=1)]
            whitened = (away.astype(float) / n) @ scales
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(squares, pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"]
            )

    return points.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def distance_from_identity(whitened: DataFrame, components: int) -> float:
    """Greatest entry of the covariance of ``whitened``, measured over all rows, minus the identity."""
    part = [F.col("whitened")[k] for k in range(components)]
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    measured = whitened.agg(*[F.covar_pop(part[a], part[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(measured, pairs))


def whiten(vectors: DataFrame, most: int = 8, vector: str = "embedding") -> DataFrame:
    """Project vectors on their ``most`` strongest components, each scaled to variance 1.

    Reads ``vec_id`` and ``vector`` and ignores other columns.  Rows whose vector is null or has a null or non-finite
    entry are left out; so are empty vectors.  All others must have one length, or a ValueError says so.  Returns one row per
    vector and component: vec_id, component (from 1), n (vectors fitted), deviation (sum of (n * x - sum of x) ** 2 over the
    dimensions, exact; null beyond a long), whitened, explained (share of the whole variance) and identity_error (greatest
    entry of the whitened vectors' covariance minus the identity).  Components without any variance are left out, so equal
    vectors, a single one or an empty table give no rows.  Repeated rows count as often as they occur.
    """
    points = whole_vectors(vectors, vector)
    fitted = fit_whitening(points)
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.axes):
        return vectors.sparkSession.createDataFrame([], names)
    rows = project(points, fitted, most)
    components = min(most, len(fitted.axes))
    error = distance_from_identity(rows, components)
    shares: Column = F.array(*[F.lit(float(s)) for s in fitted.explained[:components]])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "value")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of all rows of ``embeddings``."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
