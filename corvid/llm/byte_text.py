"""Texts of an Arrow batch as one array of UTF-8 bytes, for counting and hashing with numpy."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from inspect import signature

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

PIECE_BYTES = 1 << 20

# Words are hashed as polynomials of their bytes' random values at an odd base, modulo 2**64.
_RANDOM = np.random.Generator(np.random.PCG64(7))
_VALUES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def release_memory() -> None:
    """Return free memory to the system. Spark keeps idle Python workers for later tasks, and what they hold
    on to is missing in the stages that follow."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):      # of the GNU C library
        trim(0)


def releasing(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """``work`` on one or two tables, with memory returned after each call, when what it used is free."""
    def released(result: pa.Table) -> pa.Table:
        release_memory()
        return result

    if len(signature(work).parameters) == 1:        # Spark counts them
        return lambda table: released(work(table))
    return lambda own, other: released(work(own, other))


def pieces(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The texts (null: empty) in groups of about PIECE_BYTES, which bounds the memory of what is computed
    from them: the rows of the group, their bytes, and where each text starts, with the end as last."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + PIECE_BYTES, "right")) - 1)
        yield slice(row, end), data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end
    release_memory()


def runs(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every maximal run of true bytes that lies within one text."""
    new = np.zeros(len(inside) + 1, bool)
    new[starts] = True
    padded = np.append(inside, False)
    before = np.concatenate(([False], inside))
    return np.flatnonzero(padded & (~before | new)), np.flatnonzero(before & (~padded | new))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, equal for equal runs wherever they lie."""
    if len(_powers[0]) < len(data):
        for i, base in enumerate((_BASE, _INVERSE)):
            _powers[i] = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(len(data), base, np.uint64))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers[0][:len(data)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))
