"""Removal of passages that repeat across documents.

From every sentence on, a run of several consecutive sentences (as many as make
up twenty words) is hashed, and the hashes are counted over all documents. Where a run occurs again, its first occurrence (by document
id, then position) stays and the sentences of all others go. Overlapping runs
make this reach whole passages of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geolake.llm.storage import stored
from geolake.llm.text import blocks, expand, flat, hash_runs, row_of, split_words

LEAST_SENTENCES = 2
# A shorter run of sentences may repeat by chance.
LEAST_WORDS = 20
# Longer sentences are cut at words that their hash picks, one in eight, so that
# text without full stops is cut alike wherever it stands; then at this length.
LONGEST = 16
_STOP = np.zeros(256, bool)
_STOP[[ord("."), ord("!"), ord("?")]] = True
_ODD = np.random.default_rng(2).integers(0, 1 << 62, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sentences(texts: pa.Array):
    """Byte range, hash and number of words of every sentence of a block, and
    for each text the index of its first one. A sentence ends after a word that
    ends in a full stop, question or exclamation mark, or at a line break; one of
    over ``LONGEST`` words is cut further. Case and white space don't count."""
    data, offsets = flat(texts)
    words = split_words(data, offsets)
    if not len(words.start):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), none, np.zeros(len(texts) + 1, np.int64)
    lines = np.cumsum(data == 0x0A)
    ends = _STOP[data[words.end - 1]]
    ends[:-1] |= lines[words.start[1:]] > lines[words.end[:-1] - 1]
    ends[words.first[1:][np.diff(words.first) > 0] - 1] = True
    hashes = hash_runs(words.data, words.start, words.end)
    last = np.flatnonzero(ends)
    size = np.diff(last, prepend=-1)
    ends |= np.repeat(size > LONGEST, size) & (hashes >> np.uint64(61) == 0)
    last = np.flatnonzero(ends)
    begun = np.append(0, last[:-1] + 1)
    ends[(np.arange(len(ends)) - np.repeat(begun, last + 1 - begun)) % LONGEST == LONGEST - 1] = True
    last = np.flatnonzero(ends)
    first = np.append(0, last[:-1] + 1)
    size = last + 1 - first
    place = np.arange(len(words.start)) - np.repeat(first, size)
    factor = _ODD[place & 1023] + (place >> 10).astype(np.uint64) * np.uint64(2)
    hashed = np.add.reduceat(hashes * factor, first)
    return words.start[first], words.end[last], hashed ^ (hashed >> np.uint64(31)), size, np.searchsorted(first, words.first)


def runs_of(hashed: np.ndarray, size: np.ndarray, first: np.ndarray, least_sentences: int, least_words: int):
    """From each sentence on, the shortest run that is long enough: its first
    sentence, number of sentences and hash. Near a text's end there is none."""
    words = np.append(0, np.cumsum(size))
    begin = np.arange(len(size))
    stop = np.maximum(np.searchsorted(words, words[:-1] + least_words), begin + least_sentences)
    begin = begin[stop <= np.repeat(first[1:], np.diff(first))]
    if not len(begin):
        return begin, begin, np.zeros(0, np.uint64)
    count = stop[begin] - begin
    at = expand(begin, count)
    joined = hashed[at] * _ODD[(at - np.repeat(begin, count)) & 1023]
    return begin, count, np.add.reduceat(joined, np.cumsum(count) - count)


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_sentences: int = LEAST_SENTENCES,
                 least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each repeated run that isn't the first: doc_id, text_hash,
    sentence (index of its first sentence), sentences (their number) and
    first_doc_id, where the run stays.

    Null, empty and shorter texts have no runs. A row that repeats both id and
    text is the same document and loses nothing; an id with several texts names
    several documents, told apart by ``text_hash``. Other columns are ignored.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = 0
            for block in blocks(batch.column(1)):
                _, _, hashed, size, first = sentences(block)
                keys = batch.column(0).slice(seen, len(block))
                seen += len(block)
                begin, count, run = runs_of(hashed, size, first, least_sentences, least_words)
                row = row_of(first)[begin]
                texts = batch.column(2).slice(seen - len(block), len(block))
                yield pa.RecordBatch.from_arrays([
                    pa.array(run.view(np.int64)), keys.take(pa.array(row)), texts.take(pa.array(row)), pa.array((begin - first[row]).astype(np.int32)),
                    pa.array(count.astype(np.int32))], names=["run", "doc_id", "text_hash", "sentence", "sentences"])

    runs = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col))
                  .mapInArrow(digest, "run long, doc_id long, text_hash long, sentence int, sentences int"), "runs")
    # Stored, so that the join deals both sides anew and can split a run that very many documents share.
    repeated = stored(runs.groupBy("run").agg(F.min(F.struct("doc_id", "text_hash", "sentence")).alias("first"), F.count("*").alias("times"))
                      .where("times > 1").select("run", "first"), "repeated-runs")
    return (runs.join(repeated, "run").where(F.struct("doc_id", "text_hash", "sentence") != F.col("first"))
            .select("doc_id", "text_hash", "sentence", "sentences", F.col("first.doc_id").alias("first_doc_id")))


def removed_sentences() -> Column:
    """The sentences that the runs of a group of rows from ``find_repeats`` cover."""
    return F.array_distinct(F.flatten(F.collect_set(F.sequence("sentence", F.col("sentence") + F.col("sentences") - 1))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_sentences: int = LEAST_SENTENCES,
                   least_words: int = LEAST_WORDS, report: bool = False) -> DataFrame:
    """The documents without repeated sentences; all rows and columns are kept.

    With ``report``, three columns tell what each document lost: repeated_runs,
    removed_sentences (their number) and first_doc_id, the smallest id of a document
    where one of the runs stays (null if nothing was removed)."""
    found = find_repeats(docs, id_col, text_col, least_sentences, least_words).groupBy("doc_id", "text_hash").agg(
        removed_sentences().alias("gone"), F.count("*").alias("repeated_runs"), F.min("first_doc_id").alias("first_doc_id"))

    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), repeated.to_pylist(), strict=True):
            if text is not None and gone:
                raw, gone = text.encode(), set(gone)
                begin = sentences(pa.array([text], pa.large_string()))[0].tolist()
                edges = [*begin, len(raw)]
                text = (raw[:edges[0]] + b"".join(raw[edges[i]:edges[i + 1]] for i in range(len(begin)) if i not in gone)).decode()
            out.append(text)
        return pa.array(out, pa.string())

    joined = docs.join(found, (docs[id_col].cast("long") == found["doc_id"]) & (F.xxhash64(docs[text_col]) == found["text_hash"]), "left")
    text = arrow_udf(cut, "string")(docs[text_col], found["gone"])
    lost = [F.coalesce(found["repeated_runs"], F.lit(0)).alias("repeated_runs"),
            F.when(found["gone"].isNull(), 0).otherwise(F.size(found["gone"])).alias("removed_sentences"), found["first_doc_id"]]
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns], *lost * report)
