"""Scoring texts with a log-bilinear language model.

The model predicts each word's class from the four words before it. The most
frequent words are classes of their own; rarer ones share a class by their
ending. It is trained with noise-contrastive estimation: first on a few texts, then
every task goes on with all of its texts, and the results are averaged. Batched
matrix products give normalised class probabilities. A word's share of
its class comes from exact counts over all training texts, so every word of the
corpus has its own probability however large the vocabulary grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.storage import stored
from geolake.llm.text import Words, blocks, flat, hash_runs, row_of, split_words

CONTEXT = 4
FACTORS = 24
WORD_CLASSES = 255
ENDING_CLASSES = 255
# Texts that the network starts with, chosen by a hash of the id, so that the tasks
# begin from one sensible point. They then train it on all texts.
SAMPLE = 1000
# Words whose counts go to every task; the counts of all others are joined.
FREQUENT = 1 << 18
SLOTS = 1 << 21
NOISE = 64
BATCH = 2048
# Words that a training step looks at.
STEP = 1024
EPOCHS = 3
END, OTHER = 0, 1


def endings(words: Words) -> np.ndarray:
    """The last three bytes of each word as a number."""
    code = words.data[words.end - 1].astype(np.int64)
    for k in (2, 3):
        code |= np.where(words.end - k >= words.start, words.data[words.end - k], 0).astype(np.int64) << 8 * (k - 1)
    return code


@dataclass
class Counts:
    """What the training texts hold: ``words`` has a row (word, ending, times)
    for each distinct word, named by a 64-bit hash; the end of a text counts as
    one more word."""

    words: DataFrame
    texts: int
    tokens: int
    distinct: int


def count_words(texts: DataFrame) -> Counts:
    """Exact counts of all words of a one-column DataFrame of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in blocks(batch.column(0)):
                words = split_words(*flat(block))
                found.append(np.stack([hash_runs(words.data, words.start, words.end), endings(words).astype(np.uint64)]))
            joined = np.concatenate([np.zeros((2, 0), np.uint64), *found], axis=1)
            word, at, times = np.unique(joined[0], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(joined[1][at].astype(np.int32)), pa.array(times)],
                                             names=["word", "ending", "times"])

    words = stored(texts.mapInArrow(count, "word long, ending int, times long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("times").alias("times")), "word-counts")
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    ends = texts.count()
    return Counts(words, ends, total[0] + ends, total[1] + (ends > 0))


class Vocabulary:
    """Classes of words, and the counts of the most frequent ones in a table
    with one slot for each hash. A word that finds its slot taken counts as a
    rare one."""

    def __init__(self, counts: Counts):
        top = counts.words.orderBy(F.desc("times"), "word").limit(FREQUENT).toArrow()
        word, ending, times = (top[c].to_numpy() for c in ("word", "ending", "times"))
        word = word.view(np.uint64)
        own = min(WORD_CLASSES, len(word))
        by_ending = counts.words.groupBy("ending").agg(F.sum("times").alias("times"), F.count("*").alias("words"))
        tails = by_ending.orderBy(F.desc("times"), "ending").limit(ENDING_CLASSES).orderBy("ending").toArrow()
        self.ending = tails["ending"].to_numpy().astype(np.int64)
        self.classes = 2 + own + len(self.ending)
        times_of, words_of = np.zeros(self.classes), np.zeros(self.classes)
        times_of[2:2 + own], words_of[2:2 + own] = times[:own], 1
        times_of[2 + own:], words_of[2 + own:] = tails["times"].to_numpy(), tails["words"].to_numpy()
        times_of[END], words_of[END] = counts.texts, 1
        self.own = own
        shared = self.ending_class(ending[:own].astype(np.int64))
        np.subtract.at(times_of, shared[shared != OTHER], times[:own][shared != OTHER])
        np.subtract.at(words_of, shared[shared != OTHER], 1)
        times_of[OTHER], words_of[OTHER] = counts.tokens - times_of.sum(), counts.distinct - words_of.sum()
        # Half a count for every word, and for one never seen in each class.
        self.mass = times_of + (words_of + 1) / 2
        self.times_of = times_of
        slot = (word >> np.uint64(43)).astype(np.int64)
        taken, first = np.unique(slot, return_index=True)
        self.key, self.times = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS)
        self.key[taken], self.times[taken] = word[first], times[first]
        order = np.argsort(word[:own])
        self.named, self.name = word[:own][order], (np.arange(own) + 2)[order].astype(np.int16)

    def ending_class(self, ending: np.ndarray) -> np.ndarray:
        if not len(self.ending):
            return np.full(len(ending), OTHER)
        at = np.minimum(np.searchsorted(self.ending, ending), len(self.ending) - 1)
        return np.where(self.ending[at] == ending, 2 + self.own + at, OTHER)

    def classify(self, words: Words, hashed: np.ndarray) -> np.ndarray:
        out = self.ending_class(endings(words))
        if self.own:
            at = np.minimum(np.searchsorted(self.named, hashed), self.own - 1)
            out = np.where(self.named[at] == hashed, self.name[at], out)
        return out


def with_ends(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of a block's words with the end of each text, and the classes of
    the words before each one (ends before a text's first word)."""
    out = np.insert(classes, first[1:], END)
    size = np.diff(first) + 1
    place = np.arange(len(out)) - np.repeat(np.cumsum(size) - size, size)
    before = np.full((CONTEXT, len(out)), END, np.int64)
    for k in range(CONTEXT):
        before[k, k + 1:] = np.where(place[k + 1:] > k, out[:len(out) - k - 1], END)
    return out, before


@dataclass
class Network:
    """Log-bilinear model: a context's vector is the sum of its words' vectors,
    each scaled by its distance; its product with a class's vector is the score."""

    word: np.ndarray
    scale: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def log_probability(self, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural log probability of each class in its context."""
        out = np.empty(len(classes))
        placed = self.word[None] * self.scale[:, None]
        for a in range(0, len(classes), BATCH):
            context = sum(placed[k][before[k, a:a + BATCH]] for k in range(CONTEXT))
            score = context @ self.target.T + self.bias
            right = score[np.arange(len(score)), classes[a:a + BATCH]]
            np.exp(score, out=score)
            out[a:a + BATCH] = right - np.log(score.sum(axis=1))
        return out


    def copy(self) -> Network:
        return Network(*(value.copy() for value in vars(self).values()))


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of ``values`` that belong to the same of ``size`` classes."""
    n = values.shape[1]
    return np.bincount((at[:, None] * n + np.arange(n)).ravel(), values.ravel(), size * n).reshape(size, n).astype(np.float32)


class Trainer:
    """Noise-contrastive estimation with AdaGrad. Noise is drawn by ``share``, the
    classes' shares of all words, once for each batch."""

    def __init__(self, share: np.ndarray) -> None:
        rng = np.random.default_rng(0)
        size = len(share)
        self.share = np.maximum(share, 1e-9) / np.maximum(share, 1e-9).sum()
        self.net = Network(rng.normal(0, 0.1, (size, FACTORS)).astype(np.float32), np.ones((CONTEXT, FACTORS), np.float32),
                           rng.normal(0, 0.1, (size, FACTORS)).astype(np.float32), np.log(self.share).astype(np.float32))
        self.past = Network(*(np.full_like(value, 1e-3) for value in vars(self.net).values()))

    def learn(self, classes: np.ndarray, before: np.ndarray, rng: np.random.Generator) -> None:
        """Go once through words (their classes, and those of the words before each) in random order."""
        net, size = self.net, len(self.share)
        chance = np.log(NOISE * self.share).astype(np.float32)
        order = rng.permutation(len(classes))
        for at in np.split(order, range(STEP, len(order), STEP)):
            if not len(at):
                continue
            near, right = before[:, at], classes[at]
            placed = net.word * net.scale[:, None]
            context = sum(placed[k][near[k]] for k in range(CONTEXT))
            noise = rng.choice(size, NOISE, p=self.share)
            real = np.einsum("ij,ij->i", context, net.target[right]) + (net.bias - chance)[right]
            false = context @ net.target[noise].T
            false += (net.bias - chance)[noise]
            real = -1 / (1 + np.exp(np.clip(real, -30, 30))) / len(at)
            np.exp(np.clip(-false, -30, 30, out=false), out=false)
            false += 1
            np.divide(1 / len(at), false, out=false)
            back = real[:, None] * net.target[right] + false @ net.target[noise]
            # What flows back to each class from every distance.
            flow = np.stack([_sums(near[k], back, size) for k in range(CONTEXT)])
            slopes = Network((flow * net.scale[:, None]).sum(axis=0), (flow * net.word).sum(axis=1),
                             _sums(right, real[:, None] * context, size) + _sums(noise, false.T @ context, size),
                             (np.bincount(right, real, size) + np.bincount(noise, false.sum(axis=0), size)).astype(np.float32))
            for name, slope in vars(slopes).items():
                past = getattr(self.past, name)
                past += slope ** 2
                value = getattr(net, name)
                value -= 0.1 * slope / np.sqrt(past)


def train(classes: np.ndarray, before: np.ndarray, share: np.ndarray, epochs: int = EPOCHS) -> Trainer:
    """A first network from words that fit the memory of one process."""
    trainer, rng = Trainer(share), np.random.default_rng(0)
    for _ in range(epochs):
        trainer.learn(classes, before, rng)
    return trainer


@dataclass
class LanguageModel:
    counts: Counts
    vocabulary: Vocabulary
    network: Network


def _classified(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of the words of each block of texts, and of the words before them."""
    for block in blocks(texts):
        words = split_words(*flat(block))
        yield with_ends(vocabulary.classify(words, hash_runs(words.data, words.start, words.end)), words.first)


def learn_from_all(texts: DataFrame, vocabulary: Vocabulary, start: Trainer) -> Network:
    """Train on all texts, each task on its own from the same start, and average the
    networks. A class counts in each as much as the task met it, so words that only a
    few tasks have are not watered down by the others."""
    size = vocabulary.classes

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start.share)
        trainer.net, trainer.past = start.net.copy(), start.past.copy()
        task = TaskContext.get().partitionId()
        rng, met = np.random.default_rng(task), np.zeros(size)
        for batch in batches:
            for classes, before in _classified(batch.column(0), vocabulary):
                trainer.learn(classes, before, rng)
                met += np.bincount(classes, minlength=size)
        if met.any():
            net, weight = trainer.net, met + met.sum() * 1e-4
            sums = np.concatenate([(np.column_stack([net.word, net.target, net.bias, np.ones(size)]) * weight[:, None]).ravel(),
                                   net.scale.ravel() * met.sum(), [met.sum()]])
            yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([sums.astype(np.float32).tobytes()])], names=["task", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(sums, np.float32).astype(np.float64) for batch in batches for sums in batch.column("sums").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], names=["sums"])

    # Added up in about as many groups as each has networks, so neither a task nor the driver gets them all.
    trained = stored(texts.mapInArrow(learn, "task long, sums binary"), "networks")
    groups = isqrt(trained.count()) + 1
    rows = trained.groupBy(F.col("task") % groups).applyInArrow(add, "sums binary").collect()
    if not rows:
        return start.net
    total = sum(np.frombuffer(r[0], np.float32).astype(np.float64) for r in rows)
    each = total[:size * (2 * FACTORS + 2)].reshape(size, -1)
    each = (each[:, :-1] / np.maximum(each[:, -1:], 1e-9)).astype(np.float32)
    scale = (total[size * (2 * FACTORS + 2):-1] / total[-1]).astype(np.float32).reshape(CONTEXT, FACTORS)
    return Network(each[:, :FACTORS].copy(), scale, each[:, FACTORS:-1].copy(), each[:, -1].copy())


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> LanguageModel:
    """Count the words of all documents and train the network on all of them,
    beginning with ``sample`` ones."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = count_words(texts.select("text"))
    vocabulary = Vocabulary(counts)
    chosen = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(sample).distinct()

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _classified(batch.column(0), vocabulary):
                yield pa.RecordBatch.from_arrays([pa.array([x.astype("<i2").tobytes()]) for x in found], names=["classes", "before"])

    rows = texts.join(F.broadcast(chosen), "id", "left_semi").select("text").mapInArrow(classify, "classes binary, before binary").collect()
    classes = np.concatenate([np.zeros(0, "<i2"), *(np.frombuffer(r[0], "<i2") for r in rows)]).astype(np.int64)
    before = np.concatenate([np.zeros((CONTEXT, 0), "<i2"), *(np.frombuffer(r[1], "<i2").reshape(CONTEXT, -1) for r in rows)], axis=1)
    start = train(classes, before.astype(np.int64), vocabulary.times_of)
    return LanguageModel(counts, vocabulary, learn_from_all(texts.select("text"), vocabulary, start))


def score_documents(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, n_tokens, n_known, base_score and score.

    Words are lower-cased (A-Z); the end of a text is one more. base_score is the
    log10 probability under smoothed word frequencies, score under the model.
    Null and empty texts are their end alone. Repeated rows are scored each for
    itself; other columns are ignored.
    """
    vocabulary, network, counts = model.vocabulary, model.network, model.counts
    total = counts.tokens + (counts.distinct + 1) / 2
    class_share = np.log10(vocabulary.mass / total)
    end_score, end_known = float(np.log10(counts.texts + 0.5)), int(counts.texts > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what its frequent words add, and one for
        each distinct rare word of a text."""
        task, done = TaskContext.get().partitionId() << 36, 0
        for batch in batches:
            seen = 0
            for block in blocks(batch.column(1)):
                words = split_words(*flat(block))
                hashed = hash_runs(words.data, words.start, words.end)
                out, before = with_ends(vocabulary.classify(words, hashed), words.first)
                gain = network.log_probability(out, before) / np.log(10) - class_share[out]
                size = np.diff(words.first) + 1
                gain = np.add.reduceat(gain, np.cumsum(size) - size)
                slot = (hashed >> np.uint64(43)).astype(np.int64)
                frequent = vocabulary.key[slot] == hashed
                row, n = row_of(words.first), len(block)
                base = np.bincount(row[frequent], np.log10(vocabulary.times[slot[frequent]] + 0.5), n) + end_score
                known = np.bincount(row[frequent], minlength=n) + end_known
                order = np.lexsort((hashed[~frequent], row[~frequent]))
                rare, owner = hashed[~frequent][order], row[~frequent][order]
                new = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1]))[:len(rare)])
                times, m = np.diff(np.append(new, len(rare))), len(new)
                number = np.arange(n) + (task + done)
                keys = batch.column(0).slice(seen, n)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(number, number[owner[new]])),
                    pa.concat_arrays([keys, keys.take(pa.array(owner[new]))]),
                    pa.array(np.append(number, rare[new].view(np.int64))), pa.array(np.arange(n + m) >= n),
                    pa.array(np.append(np.zeros(n, np.int64), times)), pa.array(np.append(size, np.zeros(m, np.int64))),
                    pa.array(np.append(known, np.zeros(m, np.int64))), pa.array(np.append(base, np.zeros(m))),
                    pa.array(np.append(gain, np.zeros(m)))],
                    names=["text", "doc_id", "word", "rare", "times", "n_tokens", "n_known", "base", "gain"])
                seen += n
                done += n

    parts = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        score, "text long, doc_id long, word long, rare boolean, times long, n_tokens long, n_known long, base double, gain double")
    found = counts.words.select("word", F.lit(True).alias("rare"), F.col("times").alias("count"))
    joined = parts.join(found, ["word", "rare"], "left")
    known = F.col("n_known") + F.when(F.col("count").isNull(), 0).otherwise(F.col("times"))
    base = F.col("base") + F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    summed = joined.groupBy("text").agg(F.first("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum(known).alias("n_known"),
                                        F.sum(base).alias("base"), F.sum("gain").alias("gain"))
    base_score = F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(total)))
    return summed.select("doc_id", "n_tokens", "n_known", base_score.alias("base_score"), (base_score + F.col("gain")).alias("score"))
