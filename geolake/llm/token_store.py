"""A compact file format for token ids, written in document order.

Ids are packed with Simple-8b: the top four bits of a 64-bit word select how
many ids share the other sixty and how wide each is. A value too wide for that
follows a word with the escape selector as it is. A store is a Parquet folder
(so any storage that Spark writes works, with its commit protocol): each row is
a block of whole documents with their lengths, the packed words, and the number
of ids before the block in its part, so blocks decode independently and with
array operations only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geolake.llm.text import blocks
from geolake.llm.tokens import WORD_BPE, encode, tokenizer_folder

# Ids in a word by selector, with 60 // count bits each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
ESCAPE = 15

STORE_SCHEMA = "part int, offset long, doc_ids array<long>, lengths array<long>, words binary"


def pack_ids(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words that hold ``ids`` (unsigned)."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    width = np.zeros(n, np.uint8)
    for bits in (*range(1, 61), 64):
        low = np.uint64((1 << bits) - 1)
        if bits == 1:
            width[ids > 0] = 1
            rest = np.flatnonzero(ids > low)
        else:
            width[rest] = bits
            rest = rest[ids[rest] > low]
        if not len(rest):
            break
    selector = np.full(n, len(COUNTS) - 1, np.uint8)
    # Widest id among the next 1, 2, 4, ... ids; missing ids at the end are 0 wide.
    reach = {1: width}
    for k in (1, 2, 4, 8, 16):
        wider = reach[k].copy()
        np.maximum(wider[:n - k], reach[k][k:], out=wider[:n - k]) if n > k else None
        reach[2 * k] = wider
    for s in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[s])
        half = 1 << (count.bit_length() - 1)
        most = reach[half].copy()
        shift = count - half
        if shift and n > shift:
            np.maximum(most[:n - shift], reach[half][shift:], out=most[:n - shift])
        selector[most <= 60 // count] = s
    step = COUNTS[selector].astype(np.uint8).tobytes()
    at, i = [], 0
    while i < n:
        at.append(i)
        i += step[i]
    start = np.array(at, np.int64)
    chosen = selector[start].astype(np.int64)
    escaped = width[start] > 60
    place = np.arange(len(start)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(start) + int(escaped.sum()), np.uint64)
    padded = np.append(ids, np.zeros(60, np.uint64))
    for s, count in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero((chosen == s) & ~escaped)
        if len(mine):
            word = np.full(len(mine), s << 60, np.uint64)
            for j in range(count):
                word |= padded[start[mine] + j] << np.uint64(j * (60 // count))
            words[place[mine]] = word
    words[place[escaped]] = ESCAPE << 60
    words[place[escaped] + 1] = ids[start[escaped]]
    return words


def unpack_ids(words: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids held by Simple-8b words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE).tolist():
        if not raw[i]:
            raw[i + 1] = True
    count = np.append(COUNTS, [0, 0])[selector]
    count[raw] = 1
    first = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.uint64)
    out[first[raw]] = words[raw]
    for s, each in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero((selector == s) & ~raw)
        bits = 60 // each
        for j in range(each if len(mine) else 0):
            out[first[mine] + j] = (words[mine] >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    return out[:total]


def write_store(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                folder: str | None = None, vocabulary: str = WORD_BPE, end_id: int = 2) -> None:
    """Write every document's ids and ``end_id`` to ``path`` by ascending id.

    Null and empty texts are ``end_id`` alone. Rows that repeat a document id
    are all kept, ordered by a hash of their text. Other columns are ignored;
    an empty table gives a store without blocks.
    """
    folder = tokenizer_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            seen = 0
            for texts in blocks(batch.column(1), limit=1 << 20):
                keys = batch.column(0).slice(seen, len(texts))
                seen += len(texts)
                ids, size = encode(texts, vocabulary, folder)
                ids = np.insert(ids, np.cumsum(size), end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([written]), pa.array([keys.to_pylist()], pa.list_(pa.int64())),
                    pa.array([size + 1], pa.list_(pa.int64())), pa.array([pack_ids(ids).astype("<u8").tobytes()]),
                ], names=["part", "offset", "doc_ids", "lengths", "words"])
                written += len(ids)

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(write, STORE_SCHEMA).write.option("compression", "none").parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """One row for each stored document: doc_id, start (ids of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, so the running total is over as many rows as there are files.
    parts = (store.groupBy("part").agg(F.sum(size).alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, keys, lengths, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lengths = np.array(lengths, np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_ids(np.frombuffer(words, "<u8"), int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64()), pa.array(base + ends - lengths), pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(keys), [
                        None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return (store.join(F.broadcast(parts), "part").select((F.col("base") + F.col("offset")).alias("base"), "doc_ids", "lengths", "words")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
