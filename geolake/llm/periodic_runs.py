"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are equal. Every
run holds a Lyndon word of its period's length, and that word reaches from some
position to the next smaller or the next greater suffix. So these few candidates,
extended to both sides by the longest common extensions of the document and of
its reversal, give every run there is.

Suffix trees cost far more than reading a text, so they are built only where runs
can be: in a run of four periods all short word sequences come back within one
period, which ordinary text doesn't do for long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.suffix_tree import Extensions
from geolake.llm.text import SPACE, blocks, expand, flat, hash_runs, row_of, split_words

LEAST_WORDS = 6
LEAST_TIMES = 4
# Up to this period, sequences of a few words are looked at; above, of this many.
SHORT, LONG = 3, 8
_ODD = np.random.default_rng(12).integers(0, 1 << 62, LONG, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def runs_of(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """Start, length and smallest period of every run of ``symbols`` (integers
    from 1) of at least that many words and periods, by start and period."""
    n = len(symbols)
    ahead, back = Extensions(symbols), Extensions(symbols[::-1])
    found = []
    for rank in (ahead.rank.tolist(), (-ahead.rank).tolist()):
        after = [0] * (n + 1)
        after[n] = n + 1
        for i in range(n - 1, -1, -1):
            j, own = i + 1, rank[i]
            while j <= n and rank[j] > own:
                j = after[j]
            after[i] = j
        begin = np.arange(n)
        period = np.array(after[:n], np.int64) - begin
        near = np.flatnonzero((period * least_times <= n) & (begin + period <= n))
        begin, period = begin[near], period[near]
        left = back.common(n - begin, n - begin - period)
        length = left + period + ahead.common(begin, begin + period)
        keep = length >= np.maximum(least_words, least_times * period)
        found.append(np.stack([begin - left, length, period], 1)[keep])
    out = np.unique(np.concatenate(found), axis=0)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _distances(hashes: np.ndarray, row: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each word, how many words ago the ``size`` words from it on began the
    last time in its text; the number of all words where they never did."""
    n = len(hashes)
    grams = (row.astype(np.uint64) + np.uint64(1)) * _ODD[0]
    for k in range(size):
        grams[:n - k] = (grams[:n - k] ^ hashes[k:]) * _ODD[k]
        grams ^= grams >> np.uint64(29)
    whole = np.flatnonzero(np.arange(n) + size <= ends)
    order = whole[np.argsort(grams[whole], kind="stable")]
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    out = np.full(n, n, np.int64)
    out[order[again + 1]] = order[again + 1] - order[again]
    return out


def suspects(hashes: np.ndarray, first: np.ndarray, least_times: int = LEAST_TIMES) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of words begin and end that hold all runs of at least
    ``least_times`` periods, with a word to spare on either side. ``hashes`` has
    one number for each word, ``first`` the index of each text's first word."""
    row = row_of(first)
    begins, ends = first[:-1][row], first[1:][row]
    low, high = [], []
    longest = int(np.diff(first).max(initial=0))
    least, most, size, distance = 1, SHORT, least_times - 1, None
    while least * least_times <= longest:
        if distance is None:
            distance = _distances(hashes, row, ends, size)
            back = np.flatnonzero(distance < len(hashes))
        near = back[distance[back] <= most]
        turn = np.flatnonzero(np.diff(near) != 1)
        a, b = near[np.append(0, turn + 1)[:len(near)]], near[np.append(turn, len(near) - 1)[:len(near)]] + 1
        # From a run's second period to its last whole sequence, all sequences came less than a period ago.
        keep = b - a > (least_times - 1) * least - size
        a, b = a[keep], b[keep]
        low.append(np.maximum(a - most - 1, begins[a]))
        high.append(np.minimum(b + size, ends[a]))
        if least == 1:
            size, distance = min(LONG, (least_times - 1) * (most + 1)), None
        least, most = most + 1, 2 * most + 1
    if not low:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(low := np.concatenate(low), kind="stable")
    low, high = low[order], np.maximum.accumulate(np.concatenate(high)[order])
    apart = np.flatnonzero(low[1:] >= high[:-1])
    return low[np.append(0, apart + 1)[:len(low)]], high[np.append(apart, len(low) - 1)[:len(low)]]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
              least_times: int = LEAST_TIMES) -> DataFrame:
    """One row for each document: doc_id, runs (start, length and smallest period
    in words, by start and period) and collapsed, the text's words without those
    that repeat a run's first period, joined by single spaces.

    Words are separated by ASCII white space and compared as they are. A run has
    at least ``least_words`` words and ``least_times`` (2 or more) periods, and no
    neighbouring word continues it. Null and empty texts have no runs and collapse
    to an empty text. Rows are independent of each other, so repeated ones give
    repeated results. Other columns are ignored.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        data, offsets = flat(texts)
        words = split_words(data, offsets, lower=False)
        hashes = hash_runs(words.data, words.start, words.end)
        found = [np.zeros((0, 3), np.int64)]
        for low, high in zip(*suspects(hashes, words.first, least_times), strict=True):
            symbols = np.unique(hashes[low:high], return_inverse=True)[1] + 1
            found.append(runs_of(symbols, least_words, least_times) + [low, 0, 0])
        runs = np.concatenate(found)
        copies = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(copies, runs[:, 0] + runs[:, 2], 1)
        np.add.at(copies, runs[:, 0] + runs[:, 1], -1)
        gone = np.flatnonzero(np.cumsum(copies[:-1]))

        # The bytes of the words that stay, each after a space if it isn't its text's first.
        stays = ~SPACE[data]
        stays[expand(words.start[gone], words.end[gone] - words.start[gone])] = False
        kept = np.ones(len(words.start), bool)
        kept[gone] = False
        kept[words.first[:-1][np.diff(words.first) > 0]] = False
        out = data.copy()
        out[words.start[kept] - 1] = 0x20
        stays[words.start[kept] - 1] = True
        ends = np.append(0, np.cumsum(stays))[offsets]
        collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out[stays])])
        where = np.searchsorted(runs[:, 0], words.first)
        start = runs[:, 0] - np.repeat(words.first[:-1], np.diff(where))
        listed = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(run_type))
        return pa.ListArray.from_arrays(pa.array(where.astype(np.int32)), listed), collapsed.cast(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = 0
            for block in blocks(batch.column(1)):
                runs, collapsed = search(block)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(seen, len(block)), runs, collapsed], ["doc_id", "runs", "collapsed"])
                seen += len(block)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
