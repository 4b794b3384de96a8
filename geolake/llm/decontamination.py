"""Finding benchmark passages in documents by latent semantic retrieval.

Benchmark passages become TF-IDF vectors whose weights count over all
documents. A randomised singular value decomposition, summed on the executors,
gives a small latent space; windows of a document, about as long as a passage,
that hold much of its weight there are candidates. The longest common
subsequence of words then confirms them, and a looser match counts only if the
passage's answer is there as well, which catches paraphrases. Passages too short
for that must stand in the document word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geolake.llm.text import SPACE, blocks, flat, hash_runs, row_of, split_words

FACTORS = 128
STEP = 16
# Share of a passage's weight that a window must hold. What else it holds does
# not count against it, so the words around a copy can't hide it.
LEAST_WEIGHT = 0.5
SURE = 0.8
PARAPHRASE = 0.6
ANSWER = 0.6
# Shorter passages must stand in a text word for word, and those too short to be
# told from chance must be the whole text.
LEAST_WORDS = 8
LEAST_PHRASE = 4
# Passages searched for at once; a larger benchmark is searched in such blocks.
BLOCK = 2000
# Windows compared with all passages at once.
WINDOWS = 1 << 12
# Bytes of one text that are split into words at once, and words searched at once.
PIECE = 4 << 20
PART = 1 << 19
# Weight of a term that every document has. A passage stays findable however
# many documents hold it, and with it all its words.
LEAST_TERM = 0.1


def window_steps(words: int) -> int:
    """Steps of the windows in which a passage of so many words is looked for.

    They hold a copy whole wherever it begins. Longer ones are up to a fifth
    longer than that, so that few different sizes occur."""
    least = -(-(words + STEP - 1) // STEP)
    return max(least, int(2 ** (np.ceil(4 * np.log2(least)) / 4)))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for every text the index of its first word."""
    data, offsets = flat(texts)
    if len(texts) > 1 or len(data) <= PIECE:
        words = split_words(data, offsets)
        return hash_runs(words.data, words.start, words.end), words.first
    found, begin = [], 0
    while begin < len(data):
        end = begin + PIECE
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        words = split_words(data[begin:end], np.array([0, len(data[begin:end])]))
        found.append(hash_runs(words.data, words.start, words.end))
        begin = end
    hashed = np.concatenate(found)
    return hashed, np.array([0, len(hashed)])


def phrase_hashes(hashed: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of so many words."""
    out = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for k in range(words):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + len(out)]
    return out


def answer_of(text: str) -> str:
    """What follows the last question mark or 'Answer:', else the last sentence."""
    for mark in ("Answer:", "answer:", "?"):
        head, found, tail = text.rpartition(mark)
        if found and tail.strip():
            return tail
    return text.rstrip(" .!\n\t").rpartition(".")[2]


@dataclass
class Passages:
    """A block of the benchmark and its latent space. ``term`` is sorted."""

    item: list
    words: list[np.ndarray]
    answer: list[np.ndarray]
    term: np.ndarray
    weight: np.ndarray | None = None
    latent: np.ndarray | None = None
    basis: np.ndarray | None = None
    length: np.ndarray | None = None

    def __post_init__(self):
        self.steps = np.array([window_steps(len(own)) for own in self.words])
        self.slot = np.full(1 << 18, -1, np.int32)
        self.slot[self.term >> np.uint64(46)] = np.arange(len(self.term))
        self.crowded = len(self.term) > np.count_nonzero(self.slot >= 0)

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """Index of the benchmark term that each hash is, or -1."""
        at = self.slot[hashed >> np.uint64(46)]
        there = at >= 0
        if self.crowded:
            at[there] = np.searchsorted(self.term, hashed[there])
            at[at == len(self.term)] = -1
        at[there] = np.where(self.term[at[there]] == hashed[there], at[there], -1)
        return at

    def matrix(self, words: list[np.ndarray]) -> np.ndarray:
        """Unit TF-IDF vectors of some passages."""
        out = np.zeros((len(words), len(self.term)), np.float32)
        for row, own in zip(out, words, strict=True):
            np.add.at(row, self.find(own), 1)
        out *= self.weight
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class Phrases:
    """Short passages by their number of words: sorted hashes and their items."""

    found: dict[int, tuple[np.ndarray, list]]

    def matches(self, hashed: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str]]:
        """Text and item of every short passage in the texts."""
        row = row_of(first)
        for words, (known, items) in self.found.items():
            run = phrase_hashes(hashed, words)
            near = np.minimum(np.searchsorted(known, run), len(known) - 1)
            at = np.flatnonzero(known[near] == run)
            at = at[row[at] == row[at + words - 1]]
            if words < LEAST_PHRASE:
                at = at[np.diff(first)[row[at]] == words]
            for text, item in sorted(set(zip(row[at].tolist(), near[at].tolist(), strict=True))):
                for name in items[item]:
                    yield text, name


def _phrases(rows: list) -> Phrases:
    """Look-up tables of the short passages among some rows (item, text)."""
    grouped: dict[int, dict[int, list]] = {}
    for r in rows:
        hashed = word_hashes(pa.array([r.text], pa.large_string()))[0]
        if len(hashed):
            grouped.setdefault(len(hashed), {}).setdefault(int(phrase_hashes(hashed, len(hashed))[0]), []).append(str(r.item))
    return Phrases({words: (np.array(sorted(own), np.uint64), [own[h] for h in sorted(own)]) for words, own in grouped.items()})


@dataclass
class Model:
    """What documents are searched for: long passages in blocks, and short ones."""

    blocks: list[Passages]
    phrases: Phrases


def _term_weights(docs: DataFrame, passages: Passages) -> np.ndarray:
    """Inverse document frequency of the benchmark's terms over all documents."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total, size = np.zeros(len(passages.term), np.int64), 0, len(passages.term)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashed, first = word_hashes(block)
                at = passages.find(hashed)
                found = np.unique((row_of(first) * size + at)[at >= 0])
                seen += np.bincount(found % size, minlength=size)
                total += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, size), pa.int32()), pa.array([total, *seen.tolist()])], names=["term", "texts"])

    seen = np.zeros(len(passages.term) + 1)
    for term, texts in docs.mapInArrow(spread, "term int, texts long").groupBy("term").agg(F.sum("texts")).collect():
        seen[term] = texts
    share = (seen[:-1] + 1) / (seen[-1] + 1)
    return (LEAST_TERM - np.log(np.minimum(share, 1))).astype(np.float32)


def _latent_basis(items: DataFrame, passages: Passages, factors: int) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, by a
    randomised range finder with two power iterations. At most eight tasks each
    return one sketch of terms x factors."""
    basis = np.random.default_rng(0).normal(size=(len(passages.term), factors)).astype(np.float32)
    for _ in range(3):
        def sketch(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for block in blocks(batch.column(0), rows=256):
                    hashed, first = word_hashes(block)
                    part = passages.matrix(np.split(hashed, first[1:-1]))
                    total += part.T @ (part @ basis)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sketch"])

        parts = items.coalesce(8).select("text").mapInArrow(sketch, "sketch binary").collect()
        basis = np.linalg.qr(sum(np.frombuffer(p[0], np.float32).reshape(basis.shape) for p in parts))[0].astype(np.float32)
    return basis


def fit(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
        item_text_col: str = "text", factors: int = FACTORS) -> Model:
    """A latent space for each block of at most about ``BLOCK`` passages, and the
    passages under ``LEAST_WORDS`` words. The documents are read once, however many
    passages there are. Null passages and those without a word are left out.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    parts = max(1, -(-items.count() // BLOCK))
    short, out = [], []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        rows = own.orderBy("item", "text").collect()
        hashed = [word_hashes(pa.array([r.text], pa.large_string()))[0] for r in rows]
        short += [r for r, h in zip(rows, hashed, strict=True) if len(h) < LEAST_WORDS]
        rows, hashed = [r for r, h in zip(rows, hashed, strict=True) if len(h) >= LEAST_WORDS], [h for h in hashed if len(h) >= LEAST_WORDS]
        if rows:
            answers = [word_hashes(pa.array([answer_of(r.text)], pa.large_string()))[0] for r in rows]
            out.append((own, Passages([r.item for r in rows], hashed, answers, np.unique(np.concatenate(hashed)))))
    if out:
        every = Passages([], [], [], np.unique(np.concatenate([found.term for _, found in out])))
        weight = _term_weights(docs.select(text_col), every)
    for own, found in out:
        found.weight = weight[every.find(found.term)]
        found.basis = _latent_basis(own, found, min(factors, len(found.item), len(found.term)))
        latent = found.matrix(found.words) @ found.basis
        share = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
        found.latent = latent / share[:, None]
        found.length = share * [np.sqrt((found.weight[found.find(h)] ** 2).sum()) for h in found.words]
    return Model([found for _, found in out], _phrases(short))


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, bit-parallel over ``a``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b.tolist():
        match = row & where.get(word, 0)
        if match:
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _candidates(passages: Passages, hashed: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """Text, passage, first word and cosine of all windows near a passage; the
    nearest come first for each text and passage."""
    at = passages.find(hashed)
    use = np.flatnonzero(at >= 0)
    if not len(use):
        return
    steps = -(-np.diff(first) // STEP)
    base = np.append(0, np.cumsum(steps))
    row = row_of(first)[use]
    step, place = np.divmod(use - first[row], STEP)
    step += base[row] + 1
    vector = passages.basis * passages.weight[:, None]
    total = np.zeros((base[-1] + 1, vector.shape[1]), np.float32)
    for k in range(STEP):
        own = place == k
        total[step[own]] += vector[at[use[own]]]
    total = np.cumsum(total, axis=0, dtype=np.float64)
    begin, last = np.arange(base[-1]), np.repeat(base[1:], steps)
    found = []
    for size in np.unique(passages.steps):
        own = np.flatnonzero(passages.steps == size)
        # Some windows at a time, so that a long text needs no more memory for them than a short one.
        for a in range(0, len(begin), WINDOWS):
            some = slice(a, a + WINDOWS)
            window = (total[np.minimum(begin[some] + size, last[some])] - total[:-1][some]).astype(np.float32)
            near = window @ passages.latent[own].T
            at, item = np.nonzero(near >= LEAST_WEIGHT * passages.length[own])
            found.append((at + a, own[item], near[at, item] / np.maximum(np.linalg.norm(window[at], axis=1), 1e-9)))
    at, item, cosine = (np.concatenate(x) for x in zip(*found, strict=True))
    text = np.searchsorted(base, at, side="right") - 1
    order = np.lexsort((-cosine, item, text))
    word = first[text] + (at - base[text]) * STEP
    yield from zip(*(x[order].tolist() for x in (text, item, word, cosine)), strict=True)


def _parts(passages: Passages, hashed: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """The same, with a very long text searched in parts that overlap by a window."""
    if len(first) > 2 or len(hashed) <= PART:
        yield from _candidates(passages, hashed, first)
        return
    for begin in range(0, len(hashed), PART):
        part = hashed[begin:begin + PART + STEP * int(passages.steps.max())]
        for row, item, word, near in _candidates(passages, part, np.array([0, len(part)])):
            yield row, item, begin + word, near


def _confirmed(passages: Passages, hashed: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, dict]]:
    """Text and description of every passage whose words a candidate holds."""
    searched: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for row, item, word, near in _parts(passages, hashed, first):
        own, answer = passages.words[item], passages.answer[item]
        ranges = searched.setdefault((row, item), [])
        end = min(first[row + 1], word + passages.steps[item] * STEP)
        if any(a <= word and end <= b for a, b in ranges):
            continue
        ranges.append((max(first[row], word - len(own)), min(first[row + 1], end + len(own))))
        region = hashed[slice(*ranges[-1])]
        overlap = common_words(own, region) / len(own)
        answered = common_words(answer, region) / max(1, len(answer))
        if overlap >= SURE or overlap >= PARAPHRASE and answered >= ANSWER:
            ranges[:] = [(first[row], first[row + 1])]
            yield row, {"item": str(passages.item[item]), "cosine": near, "overlap": overlap, "answer": answered}


def leaks(text: Column, model: Model) -> Column:
    """The benchmark passages in a text, as an array of structs: item (as text),
    cosine, overlap (share of its words found in order) and answer (the same
    for its answer). Null and empty texts have none, as has every text if there
    is no benchmark."""
    kind = pa.struct([("item", pa.string()), ("cosine", pa.float64()), ("overlap", pa.float64()), ("answer", pa.float64())])

    def search(texts: pa.Array) -> pa.Array:
        out: list[list] = []
        for block in blocks(texts, limit=1 << 20):
            found: list[list] = [[] for _ in range(len(block))]
            hashed, first = word_hashes(block)
            for passages in model.blocks:
                for row, leak in _confirmed(passages, hashed, first):
                    found[row].append(leak)
            for row, item in model.phrases.matches(hashed, first):
                found[row].append({"item": item, "cosine": 1.0, "overlap": 1.0, "answer": 1.0})
            out += found
        return pa.array(out, pa.list_(kind))

    return arrow_udf(search, "array<struct<item: string, cosine: double, overlap: double, answer: double>>")(text)
