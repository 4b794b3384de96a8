"""Reading texts inside tasks as flat byte arrays, so that splitting and
hashing words are a few numpy passes instead of a Python step per word.

White space here is ASCII white space (space and 0x09-0x0D); a word is a
maximal run of other bytes. Null texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MIX = np.uint64(0x9E3779B97F4A7C15)
# Keeps the first 0..8 bytes of a little-endian 64-bit word.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Words of several texts: byte range in ``data`` of each, and for every
    text the index of its first word (with the total as last entry)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, rows: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes and at most ``rows`` texts,
    each with whole texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        base = sizes[begin - 1] if begin else 0
        stop = max(begin + 1, min(begin + rows, int(np.searchsorted(sizes, base + limit, side="right"))))
        yield texts.slice(begin, stop - begin)
        begin = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=solid[1:-1])
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins = solid[1:-1] & ~solid[:-2]
    begins[inner] = solid[1:-1][inner]
    ends = solid[1:-1] & ~solid[2:]
    ends[inner - 1] = solid[1:-1][inner - 1]
    start = np.flatnonzero(begins)
    return Words(LOWER[data] if lower else data, start, np.flatnonzero(ends) + 1,
                 np.searchsorted(start, offsets))


def expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indexes start[i] .. start[i] + count[i] - 1 for each i, in order."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(start - before, count)


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same wherever it stands."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = end - start
    out = left.astype(np.uint64) * _MIX
    todo, at = slice(None), start
    while len(left):
        part = (out[todo] ^ (eight[at] & _KEEP[np.minimum(left, 8)])) * _MIX
        part ^= part >> np.uint64(32)
        out[todo] = part
        more = np.flatnonzero(left > 8)
        todo = more if isinstance(todo, slice) else todo[more]
        at, left = at[more] + 8, left[more] - 8
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def row_of(first: np.ndarray) -> np.ndarray:
    """For each word, the text it stands in."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sum_rows(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one for each word) over the words of each text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
