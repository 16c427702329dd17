"""Vectorised hashes of words and byte runs in a batch of texts (numpy, used inside tasks)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20260701).integers(1, 2**63, 256, dtype=np.uint64)
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of any byte runs of one buffer, from prefix sums of a polynomial modulo 2**64."""

    _up = powers(BASE, 1 << 16)
    _down = powers(INVERSE, 1 << 16)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if n > len(RollingHash._up):
            RollingHash._up, RollingHash._down = powers(BASE, 2 * n), powers(INVERSE, 2 * n)
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * RollingHash._up[: n - 1], out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash per run [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * RollingHash._down[starts])


@dataclass
class Texts:
    """Some whole texts of a batch, one after another in one buffer of UTF-8 bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words (runs without ASCII white space) and each text's first word number."""
        if not len(self.data):
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(len(self.offsets), dtype=np.int64)
        white = WHITE[self.data]
        edge = np.ones(len(self.data) + 1, dtype=bool)
        edge[1:-1] = white[:-1]
        edge[self.offsets] = True
        starts = np.flatnonzero(edge[:-1] & ~white)
        edge[1:-1] = white[1:]
        edge[self.offsets] = True
        ends = np.flatnonzero(edge[1:] & ~white) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def texts_of(column: pa.Array, lower: bool = False, size: int = 1 << 19) -> Iterator[Texts]:
    """Walk a string column in runs of whole texts of about ``size`` bytes; null counts as empty."""
    values = pc.fill_null(column, "").cast(pa.large_string())
    if not len(values):
        return
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    held = values.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        own = offsets[first : last + 1]
        part = data[own[0] : own[-1]]
        yield Texts(first, LOWER[part] if lower else part, own - own[0])
        first = last
