"""Toxicity by a factorization machine over hashed terms.

Terms are a text's words and their first letters. Besides a weight, each term
has a short vector, and the product of two terms' vectors scores them standing
in one text: an insult beside the mention of a group can weigh more than both
do alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geolake.llm.text import blocks, flat, hash_runs, row_of, split_words

BITS = 18
STEM = 4
# The model is fitted on at most this many labelled texts, chosen by a hash.
SAMPLE = 16_000
FACTORS = 8
EPOCHS = 8
BATCH = 128
RATE = 0.3
# Standard errors by which a term's share of toxic texts must differ from the usual.
LEAST_Z = 5
# The same for texts with two terms, against what the terms' own weights make of them.
LEAST_PAIR_Z = 7
# Pairs are looked for among this many terms, those most often in toxic texts.
PAIR_TERMS = 1000


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of a block's texts end to end, and each text's
    number of them."""
    words = split_words(*flat(texts))
    row = row_of(words.first)
    whole = hash_runs(words.data, words.start, words.end)
    stem = hash_runs(words.data, words.start, np.minimum(words.end, words.start + STEM)) * np.uint64(0xC2B2AE3D27D4EB4F)
    shift = np.uint64(64 - BITS)
    found = np.unique(np.concatenate([row << BITS | (h >> shift).astype(np.int64) for h in (whole, stem)]))
    return found & ((1 << BITS) - 1), np.bincount(found >> BITS, minlength=len(texts))


@dataclass
class Machine:
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def score(self, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Probability for each text; one without terms has that of the bias."""
        first = np.append(0, np.cumsum(count))
        part = np.concatenate([self.weight[term, None], self.factor[term], (self.factor[term] ** 2).sum(axis=1, keepdims=True)], axis=1)
        total = np.concatenate([np.zeros((1, part.shape[1])), np.cumsum(part, axis=0, dtype=np.float64)])
        total = total[first[1:]] - total[first[:-1]]
        raw = self.bias + total[:, 0] + ((total[:, 1:-1] ** 2).sum(axis=1) - total[:, -1]) / 2
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _learn(model: Machine, term: np.ndarray, count: np.ndarray, label: np.ndarray, telling: np.ndarray, epochs: int) -> None:
    """Improve the model by AdaGrad on the logistic loss, with the ``telling`` terms only."""
    rng = np.random.default_rng(0)
    size, factors = model.factor.shape
    row = np.repeat(np.arange(len(count)), count)[telling[term]]
    term, count = term[telling[term]], np.bincount(row, minlength=len(count))
    first = np.append(0, np.cumsum(count))
    past = np.full((size, factors + 1), 1e-2, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for texts in np.split(order, range(BATCH, len(order), BATCH)):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in texts]) if len(texts) else texts
            used, n = term[at], count[texts]
            if not len(used):
                continue
            error = np.repeat(model.score(used, n) - label[texts], n)
            row = np.repeat(np.arange(len(n)), n)
            own = model.factor[used]
            summed = np.stack([np.bincount(row, own[:, f], len(n)) for f in range(factors)], axis=1)
            spread = np.concatenate([error[:, None], error[:, None] * (summed[row] - own)], axis=1)
            there, back = np.unique(used, return_inverse=True)
            slope = np.stack([np.bincount(back, spread[:, f]) for f in range(factors + 1)], axis=1) / len(n) ** 0.5
            past[there] += slope ** 2
            step = RATE * slope / np.sqrt(past[there])
            model.weight[there] -= step[:, 0]
            model.factor[there] -= step[:, 1:] * 0.1


def _toxic_pairs(model: Machine, term: np.ndarray, count: np.ndarray, label: np.ndarray, eager: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the ``eager`` terms that are toxic together beyond what the model
    makes of each, and by how much (in log odds) for every two of them."""
    place = np.full(len(model.weight), -1)
    place[eager] = np.arange(len(eager))
    both, toxic, expected, spread = np.zeros((4, len(eager), len(eager)), np.float32)
    first = np.append(0, np.cumsum(count))
    for begin in range(0, len(label), 2000):
        texts = slice(begin, begin + 2000)
        here = term[first[begin]:first[min(begin + 2000, len(label))]]
        held, score = place[here], model.score(here, count[texts])
        row = np.repeat(np.arange(len(count[texts])), count[texts])
        present = np.zeros((len(count[texts]), len(eager)), np.float32)
        present[row[held >= 0], held[held >= 0]] = 1
        for total, each in ((both, None), (toxic, label[texts]), (expected, score), (spread, score * (1 - score))):
            total += present.T @ (present if each is None else present * each[:, None].astype(np.float32))
    clear = (toxic - expected > LEAST_PAIR_Z * np.sqrt(spread + 1)) & (toxic >= 10)
    np.fill_diagonal(clear, False)
    rate, usual = (toxic + 0.5) / (both + 1), np.clip(expected / np.maximum(both, 1), 1e-3, 1 - 1e-3)
    gain = np.where(clear, np.log(rate / (1 - rate)) - np.log(usual / (1 - usual)), 0)
    found = np.flatnonzero(clear.any(axis=1))
    return eager[found], gain[np.ix_(found, found)]


def train(term: np.ndarray, count: np.ndarray, label: np.ndarray, factors: int = FACTORS, epochs: int = EPOCHS) -> Machine:
    """Fit the machine to texts given by their terms (see ``terms``).

    Terms whose texts are toxic clearly more or less often than others are learned
    first; the rest would only memorise labels. Then terms join that say little alone
    but are toxic together with another one. Their vectors start out so that they
    account for what was missed, and all are learned on together.
    """
    rng = np.random.default_rng(0)
    size = 1 << BITS
    rate = float(np.clip(label.mean() if len(label) else 0.0, 1e-3, 1 - 1e-3))
    texts_with = np.bincount(term, minlength=size)
    surplus = np.bincount(term, np.repeat(label, count), size) - rate * texts_with
    scale = np.sqrt(rate * (1 - rate) * np.maximum(texts_with, 1))
    telling = (np.abs(surplus) > LEAST_Z * scale) & (texts_with >= 5)
    model = Machine(float(np.log(rate / (1 - rate))), np.zeros(size, np.float32),
                    (rng.normal(0, 0.01, (size, factors)) * telling[:, None]).astype(np.float32))
    _learn(model, term, count, label, telling, epochs)

    eager = np.argsort(np.where(texts_with >= 10, -surplus / scale, np.inf))[:PAIR_TERMS]
    paired, gain = _toxic_pairs(model, term, count, label, eager[(surplus > scale)[eager]])
    if len(paired):
        # The best vectors whose products are the gains.
        np.fill_diagonal(gain, gain.sum(axis=1))
        value, vector = np.linalg.eigh(gain.astype(np.float64))
        most = np.argsort(-value)[:factors]
        model.factor[paired, :len(most)] += (vector[:, most] * np.sqrt(np.maximum(value[most], 0) / 2)).astype(np.float32)
        telling[paired] = True
        _learn(model, term, count, label, telling, epochs)
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample: int = SAMPLE) -> Machine:
    """Learn from at most ``sample`` labelled documents. Labels that are null or
    have no document teach nothing; without any, every text scores alike."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label is not null")
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def digest(batches):
        for batch in batches:
            seen = 0
            for block in blocks(batch.column(1)):
                found, count = terms(block)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(seen, len(block)), pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), pa.array(found.astype(np.int32)))], names=["label", "terms"])
                seen += len(block)

    rows = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(digest, "label int, terms array<int>").toArrow()
    lists = rows["terms"].combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays(lists.chunks)
    return train(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), (rows["label"].to_numpy() > 0).astype(np.float64))


def toxicity(text: Column, model: Machine) -> Column:
    """Probability that a text is toxic; null texts score as empty ones."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([[], *(model.score(*terms(block)) for block in blocks(texts))]))

    return arrow_udf(score, "double")(text)
