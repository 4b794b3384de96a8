"""Counting quotient filters over 64-bit fingerprints.

A fingerprint's leading bits, its quotient, choose a run; the rest, its
remainder, is stored in that run, in ascending order. One bit per quotient says
whether it has a run, one bit per slot where a run ends. A fingerprint that was
added more than once is followed by slots that hold its count, which a third bit
marks. Nothing is lost: a filter gives its fingerprints and counts back in order,
so filters of any sizes merge exactly.

A filter here covers one range of the fingerprint space, so that those of many
partitions can be merged range by range.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HEADER = np.dtype([("quotient_bits", "<u1"), ("width", "<u1"), ("slots", "<u8")])


class Counts(NamedTuple):
    """Distinct fingerprints in ascending order, and how often each was added."""

    fingerprints: np.ndarray
    times: np.ndarray


def counted(fingerprints: np.ndarray) -> Counts:
    return Counts(*np.unique(fingerprints, return_counts=True))


def merged(filters: list[Counts]) -> Counts:
    """All fingerprints of several filters, with their counts added up."""
    if not filters:
        return counted(np.zeros(0, np.uint64))
    # A stable sort merges runs that are sorted already.
    fingerprints = np.concatenate([f.fingerprints for f in filters])
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, times = fingerprints[order], np.concatenate([f.times for f in filters])[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[:len(fingerprints)])
    return Counts(fingerprints[first], np.add.reduceat(times, first) if len(first) else times)


def encode(counts: Counts, range_bits: int) -> bytes:
    """Store ``counts``, whose fingerprints share their first ``range_bits`` bits."""
    n = len(counts.fingerprints)
    # About one quotient for each fingerprint, and remainders of whole bytes.
    width = max(1, (64 - range_bits - max(0, n - 1).bit_length()) // 8)
    quotient_bits = 64 - range_bits - 8 * width
    low = counts.fingerprints & np.uint64((1 << (8 * width)) - 1)
    inner = counts.fingerprints & np.uint64((1 << (64 - range_bits)) - 1)
    quotient = (inner >> np.uint64(8 * width)).astype(np.int64)

    extra = (counts.times - 1).astype(np.uint64)
    digits = np.zeros(n, np.int64)
    left = extra.copy()
    while left.any():
        digits += left > 0
        left = left >> np.uint64(8 * width) if width < 8 else np.zeros_like(left)
    at = np.arange(n) + np.cumsum(digits) - digits
    slots = np.zeros(n + int(digits.sum()), "<u8")
    slots[at] = low
    counter = np.ones(len(slots), bool)
    counter[at] = False
    for digit in range(int(digits.max(initial=0))):
        has = digits > digit
        slots[at[has] + 1 + digit] = (extra[has] >> np.uint64(8 * width * digit)) & np.uint64((1 << (8 * width)) - 1)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotient] = True
    ends = np.zeros(len(slots), bool)
    last = np.append(quotient[1:] != quotient[:-1], True)[:n]
    ends[(at + digits)[last]] = True
    header = np.array([(quotient_bits, width, len(slots))], HEADER)
    return b"".join([header.tobytes(), np.packbits(occupied).tobytes(), np.packbits(ends).tobytes(), np.packbits(counter).tobytes(),
                     slots.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()])


def decode(stored: bytes, range_bits: int, prefix: int) -> Counts:
    """The content of a filter over the fingerprints that begin with ``prefix``."""
    quotient_bits, width, n = (int(v) for v in np.frombuffer(stored, HEADER, 1)[0])
    at = HEADER.itemsize

    def bits(count: int) -> np.ndarray:
        nonlocal at
        size = -(-count // 8)
        at += size
        return np.unpackbits(np.frombuffer(stored, np.uint8, size, at - size), count=count).astype(bool)

    occupied, ends, counter = bits(1 << quotient_bits), bits(n), bits(n)
    slots = np.zeros((n, 8), np.uint8)
    slots[:, :width] = np.frombuffer(stored, np.uint8, n * width, at).reshape(n, width)
    slots = slots.view("<u8").ravel()
    run = np.cumsum(ends) - ends
    first = np.flatnonzero(~counter)
    quotient = np.flatnonzero(occupied)[run[first]].astype(np.uint64)
    fingerprints = quotient << np.uint64(8 * width) | slots[first] if width < 8 else slots[first]
    if range_bits:
        fingerprints |= np.uint64(prefix) << np.uint64(64 - range_bits)
    times = np.ones(len(first), np.int64)
    digits = np.diff(np.append(first, n)) - 1
    for digit in range(int(digits.max(initial=0))):
        has = digits > digit
        times[has] += (slots[first[has] + 1 + digit] << np.uint64(8 * width * digit)).astype(np.int64)
    return Counts(fingerprints, times)
