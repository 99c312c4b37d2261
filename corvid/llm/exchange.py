"""Totals over all chunks of a corpus, for what each chunk holds.

A chunk is one row that stands for many texts. It asks with hashed keys and numbers for each; the rows for a key
from all chunks meet in one task, once per chunk however often the chunk has the key, and what is found out
there returns to each chunk. Keys are dealt by their highest bits, so parts are even and as many as needed."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from corvid.llm.byte_text import releasing

TASK_KEYS = 1 << 20         # of all chunks, in one part
ASKED = "chunk string, part int, keys binary, numbers binary"
TOLD = "chunk string, part int, numbers binary, sums array<double>"
_codec = pa.Codec("zstd", compression_level=3)


def shrunk(numbers: np.ndarray) -> bytes:
    """Integers compressed with their lowest bytes first, then the next ones, and so on."""
    raw = numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()
    return np.uint64(len(raw)).tobytes() + _codec.compress(raw, asbytes=True)


def grown(data: bytes, kind: type) -> np.ndarray:
    raw = _codec.decompress(data[8:], int(np.frombuffer(data, np.uint64, 1)[0]), asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def part_bits(keys: int) -> int:
    """As a power of two, the parts to deal that many keys into."""
    return max(0, int(keys // TASK_KEYS).bit_length())


def asked(chunk: str, keys: np.ndarray, numbers: np.ndarray, bits: int) -> pa.Table:
    """Numbers under their keys, in parts by the keys' highest bits."""
    order = np.argsort(keys)
    keys, numbers = keys[order], numbers[order]
    cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1)) if bits else np.array([0, len(keys)])
    used = np.flatnonzero(np.diff(cuts))
    return pa.table({"chunk": pa.array([chunk] * len(used), pa.string()), "part": pa.array(used, pa.int32()),
                     "keys": pa.array([shrunk(np.diff(keys[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))) for i in used], pa.binary()),
                     "numbers": pa.array([shrunk(numbers[cuts[i]:cuts[i + 1]].ravel()) for i in used], pa.binary())})


def told(answers: pa.Table, keys: np.ndarray, columns: int) -> np.ndarray:
    """The answers to ``asked``, in the order of ``keys``."""
    rows = np.argsort(answers["part"].to_numpy())
    found = np.concatenate([grown(answers["numbers"][int(i)].as_py(), np.int64) for i in rows]).reshape(-1, columns)
    out = np.empty_like(found)
    out[np.argsort(keys)] = found
    return out


def answered(answer: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, list[float]]]):
    """Add up each key's numbers over all chunks. ``answer`` turns different keys, their totals, each row's place
    among them and its own numbers into what the row is told, and gives sums over the keys."""
    def totals_of(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(grown(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        different, place = np.unique(np.concatenate(keys), return_inverse=True)
        own = np.concatenate([grown(n.as_py(), np.int64) for n in table["numbers"]]).reshape(len(place), -1)
        totals = np.stack([np.bincount(place, column, len(different)) for column in own.T], 1).astype(np.int64)
        told, sums = answer(different, totals, place, own)
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "numbers": pa.array([shrunk(t.ravel()) for t in np.split(told, ends[:-1])], pa.binary()),
                         "sums": pa.array([sums] + [None] * (len(ends) - 1), pa.list_(pa.float64()))})
    return releasing(totals_of)
