"""Packing documents into training sequences by multiway differencing.

Documents are cut into full sequences and a remainder. The remainders of a
group are spread over windows with the largest differencing method of Karmarkar
and Karp: partial partitions are merged so that the fullest windows of one meet
the emptiest of the other, which leaves nearly equal windows. A group starts
with the fewest windows that could hold it and gets another one whenever a
window exceeds the capacity. Each task packs the documents that it reads, so
nothing is shuffled and memory is bounded by one block of texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.text import blocks
from geolake.llm.tokens import BYTE_BPE, encode, tokenizer_folder

SEQUENCE = 2048
# Remainders over this length are halved, which lets windows fill up.
PIECE = 1024
GROUP_WINDOWS = 64

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def difference(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Spread items over ``windows`` so that the sums are nearly equal.

    Returns the indexes of the items in each window. Ties are broken by the
    order of the items, so the result is always the same.
    """
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        members: list[tuple] = [()] * windows
        members[0] = (i,)
        heap.append((-size, i, sums, members))
    heapq.heapify(heap)
    turn = len(heap)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        joined = [x + y for x, y in zip(in_a, reversed(in_b), strict=True)]
        sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), turn, sums, [joined[i] for i in order.tolist()]))
        turn += 1
    return [list(m) for m in heap[0][3]] if heap else []


def pack_group(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity`` for items no larger than that."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        packed = difference(sizes, windows)
        over = max((int(sizes[w].sum()) for w in packed), default=0)
        if over <= capacity:
            return [w for w in packed if w]
        windows += 1


def cut(tokens: np.ndarray, sequence: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of every piece: full sequences first, then
    the remainder in equal parts of at most ``piece``."""
    doc, start, length = [], [], []
    for i, n in enumerate(tokens.tolist()):
        full = n // sequence
        rest = n - full * sequence
        parts = -(-rest // piece)
        marks = [k * sequence for k in range(full)] + [full * sequence + rest * k // parts for k in range(parts)] + [n]
        doc += [i] * (len(marks) - 1)
        start += marks[:-1]
        length += [b - a for a, b in zip(marks, marks[1:], strict=False)]
    return np.array(doc, np.int64), np.array(start, np.int64), np.array(length, np.int64)


def place(length: np.ndarray, capacity: int, group_windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    full = np.flatnonzero(length == capacity)
    sequence[full] = np.arange(len(full))
    used = len(full)
    rest = np.flatnonzero(length < capacity)
    groups = max(1, round(int(length[rest].sum()) / (capacity * group_windows)))
    for k in range(groups):
        group = rest[k::groups]
        if not len(group):
            continue
        for window in pack_group(length[group], capacity):
            members = group[sorted(window)]
            sequence[members] = used
            offset[members] = np.cumsum(length[members]) - length[members]
            used += 1
    return sequence, offset


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None,
                   vocabulary: str = BYTE_BPE, end_id: int = 1, sequence: int = SEQUENCE, piece: int = PIECE,
                   group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """One row for each piece of a document, with its place and token ids.

    Every document is its ids followed by ``end_id``, so null and empty texts
    are one id long. Columns: doc_id, start (ids of the document before the
    piece), length, doc_tokens, sequence_id, offset (ids before it in its
    sequence) and ids (little-endian unsigned 32-bit). Repeated rows are packed
    each for itself; an empty table gives no rows; other columns are ignored.
    """
    folder = tokenizer_folder(folder)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, used = TaskContext.get().partitionId() << 36, 0
        for batch in batches:
            seen = 0
            for texts in blocks(batch.column(1), limit=4 << 20):
                keys = batch.column(0).slice(seen, len(texts))
                seen += len(texts)
                ids, size = encode(texts, vocabulary, folder)
                ids = np.insert(ids.astype("<u4"), np.cumsum(size), end_id)
                size = size + 1
                doc, start, length = cut(size, sequence, piece)
                number, offset = place(length, sequence, group_windows)
                ends = np.cumsum(length)
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(size[doc]),
                    pa.array(number + (task + used)), pa.array(offset),
                    pa.Array.from_buffers(pa.binary(), len(doc), [
                        None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]),
                ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                used += int(number.max()) + 1

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, SCHEMA)
