"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed letter trigrams. A spherical
k-means splits each language's sample into a few clusters, and a text gets the
language of the centroid with the greatest cosine. A text much farther from it
than nearly all texts of the language and of about its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geolake.llm.text import LOWER, blocks, flat

DIMENSIONS = 4096
UNKNOWN = "und"
# A language is learned from at most this many of its texts.
SAMPLE = 400
CLUSTERS = 4
SLACK = 0.5
# Share of a language's texts of a length that may be odd without moving its bound.
ODD = 0.05
# A length with fewer texts has no bound of its own.
LEAST_TEXTS = 20
LENGTHS = 32

# Bytes that are no letters read as a space; bytes over 0x7F belong to letters.
_LETTER = np.where((LOWER >= ord("a")) & (LOWER <= ord("z")) | (np.arange(256) >= 0x80), LOWER, 0x20).astype(np.uint32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each text of a block has each hashed trigram."""
    data, offsets = flat(texts)
    if len(data) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    letter = _LETTER[data]
    code = letter[:-2] | letter[1:-1] << 8 | letter[2:] << 16
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keep = (row[:-2] == row[2:]) & (letter[1:-1] != 0x20)
    place = (code * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64) + row[:-2] * DIMENSIONS
    return np.bincount(place[keep], minlength=len(texts) * DIMENSIONS).reshape(len(texts), -1).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """What ``fit`` learned: weights of trigrams, unit centroids with the
    language of each, and the least cosine at which it accepts a text of each
    length."""

    weight: np.ndarray
    centre: np.ndarray
    language: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weight)


def _length(counts: np.ndarray) -> np.ndarray:
    """Length of texts, to a factor of two, from their trigram counts."""
    return np.minimum(np.log2(counts.sum(axis=1) + 1).astype(int), LENGTHS - 1)


def _bounds(cosine: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Least cosine to accept at each length. Longer texts are nearer to their
    centroid, so a length with few texts has the bound of the next shorter one."""
    out, bound = np.zeros(LENGTHS, np.float32), cosine.min()
    for k in range(LENGTHS):
        own = cosine[length == k]
        if len(own) >= LEAST_TEXTS:
            bound = np.quantile(own, ODD)
        out[k] = bound * SLACK
    return out


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means from evenly spaced texts; empty clusters are left out."""
    centre = vectors[np.unique(np.linspace(0, len(vectors) - 1, clusters).astype(int))]
    for _ in range(20):
        nearest = np.argmax(vectors @ centre.T, axis=1)
        centre = _unit(np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)]))
    return centre


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample: int = SAMPLE, clusters: int = CLUSTERS) -> Centroids:
    """Learn centroids from documents that name their language.

    Trigram weights count over all of them; the centroids are fitted on at most
    ``sample`` texts of each language, chosen by a hash of the id. Rows without
    text or language teach nothing.
    """
    known = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for block in blocks(batch.column(0), rows=512):
                seen += (trigram_counts(block) > 0).sum(axis=0)
                total += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, DIMENSIONS), pa.int32()), pa.array([total, *seen.tolist()])],
                                         names=["term", "texts"])

    seen = np.zeros(DIMENSIONS + 1)
    for term, texts in known.select("text").mapInArrow(spread, "term int, texts long").groupBy("term").agg(F.sum("texts")).collect():
        seen[term] = texts
    weight = np.log((seen[-1] + 1) / (seen[:-1] + 1)).astype(np.float32) + 0.1

    # Hashes are uniform, so the smallest ones of a language lie under a bound that
    # follows from its size: few rows are ranked, however many there are.
    size = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("size")))
    low = known.select("id", "lang").join(size, "lang").where(
        (F.xxhash64("id") / F.lit(2.0**64) + 0.5) * F.col("size") < 4 * sample + 100)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = low.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample).select("id")
    texts = known.join(F.broadcast(chosen.distinct()), "id", "left_semi").select("lang", "text").toArrow()
    model = Centroids(weight, np.zeros((0, DIMENSIONS), np.float32), [], np.zeros((0, LENGTHS), np.float32))
    languages = texts["lang"].to_numpy()
    counts = [trigram_counts(block) for chunk in texts["text"].chunks for block in blocks(chunk, rows=512)]
    vectors = model.vectors(np.concatenate(counts)) if counts else model.centre
    length = np.concatenate([np.zeros(0, int), *map(_length, counts)])
    for language in sorted(set(languages)):
        chosen = (languages == language) & (np.abs(vectors).sum(axis=1) > 0)
        own = vectors[chosen]
        if len(own):
            centre = _cluster(own, clusters)
            bounds = _bounds((own @ centre.T).max(axis=1), length[chosen])
            model.least = np.concatenate([model.least, [bounds] * len(centre)])
            model.centre = np.concatenate([model.centre, centre])
            model.language += [language] * len(centre)
    return model


def identify(text: Column, model: Centroids) -> Column:
    """A struct of lang, score (the cosine, 0 to 1) and rejected.

    Null texts and texts without a letter are ``und`` with score 0 and are
    rejected, as is every text if nothing was learned. A rejected text with
    letters still names its nearest language. Ties go to the first centroid.
    """
    kinds = [pa.field("lang", pa.string()), pa.field("score", pa.float64()), pa.field("rejected", pa.bool_())]

    def predict(texts: pa.Array) -> pa.Array:
        names, scores, out = [], [], []
        for block in blocks(texts, rows=512):
            counts = trigram_counts(block)
            near = model.vectors(counts) @ model.centre.T
            letters = pc.match_substring_regex(block, r"\pL").to_numpy(zero_copy_only=False)
            if not len(model.language):
                letters, near = np.zeros_like(letters), np.zeros((len(block), 1), np.float32)
            best = np.argmax(near, axis=1)
            score = np.clip(near[np.arange(len(block)), best], 0, 1).astype(np.float64)
            names += [model.language[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), letters.tolist(), strict=True)]
            scores.append(np.where(letters, score, 0.0))
            out.append(~letters | (score < (model.least[best, _length(counts)] if len(model.language) else 2)))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([[], *scores])),
                                           pa.array(np.concatenate([np.zeros(0, bool), *out]))], fields=kinds)

    return arrow_udf(predict, "struct<lang: string, score: double, rejected: boolean>")(text)
