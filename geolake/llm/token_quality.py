"""Quality rules from how well a public vocabulary fits a text.

Natural text of a language costs about the same number of tokens per character,
needs few byte fallbacks and spreads its tokens alike. Documents far outside
their language's usual band in any of the three are rejected, as are very short
and very repetitive ones.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.storage import stored
from geolake.llm.text import SPACE, blocks, expand, flat, hash_runs, row_of, split_words
from geolake.llm.tokens import PIECE_BPE, word_encoder, tokenizer_folder

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
REPEATED = 0.5
# Half the width of a band in interquartile ranges of the language's documents.
BAND = 4.0
# Fewer documents of a length don't make a band: it would span them all.
LEAST_TEXTS = 20
MEASURES = {"chars_per_token": 0.15, "fallback_share": 0.02, "token_entropy": 0.05}

SCHEMA = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_tokens long, chars_per_token double, fallback_share double, token_entropy double")


def repeated_words(hashed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, its words in three-word windows that it has twice or more."""
    row = row_of(first)
    at = expand(first[:-1], np.maximum(np.diff(first) - 2, 0))
    window = hashed[at]
    for k, odd in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        window = (window ^ (window >> np.uint64(29))) * np.uint64(odd) + hashed[at + k]
    window = window * np.uint64(0xFF51AFD7ED558CCD) + row[at].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(window), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(hashed), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return np.bincount(row[covered], minlength=len(first) - 1)


@functools.lru_cache(maxsize=2)
def _fallback_ids(folder: str) -> np.ndarray:
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{PIECE_BPE}")
    return np.array([pieces.is_byte(i) or pieces.is_unknown(i) for i in range(pieces.vocab_size())])


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def measure_block(texts: pa.Array, folder: str) -> list[np.ndarray]:
    """The columns of ``SCHEMA`` after lang, for a block of texts."""
    data, offsets = flat(texts)
    words = split_words(data, offsets, lower=False)
    count = np.diff(words.first)
    solid = ~SPACE[data] & ((data & 0xC0) != 0x80)
    symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))[data]
    raw, edges, repeats = data.tobytes(), offsets.tolist(), []
    for a, b in zip(edges, edges[1:], strict=False):
        lines = [line for line in raw[a:b].split(b"\n") if line and not line.isspace()]
        repeats.append(len(lines) - len(set(lines)))
    ids, per_word = word_encoder(folder, PIECE_BPE)[0](data, words.start, words.end)
    first = np.append(0, np.cumsum(per_word))[words.first]
    tokens = np.diff(first)
    some = np.maximum(tokens, 1)
    kinds, times = np.unique(np.repeat(np.arange(len(tokens)), tokens) << 16 | ids, return_counts=True)
    row = kinds >> 16
    share = times / some[row]
    chars = _per_text(solid, offsets)
    return [count, chars, _per_text(symbol, offsets), np.array(repeats, np.int64),
            repeated_words(hash_runs(data, words.start, words.end), words.first), tokens, chars / some,
            _per_text(_fallback_ids(folder)[ids], first) / some,
            np.bincount(row, -share * np.log2(share), minlength=len(tokens)) / np.log2(some + 1)]


def _bands(passed: DataFrame) -> DataFrame:
    """Quartiles of each measure for every language and length.

    A length with few documents has those of the nearest length with enough, or
    of the whole language if there is none."""
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_band") for m in MEASURES]
    found = passed.rollup("lang", "length").agg(F.count("*").alias("texts"), *quartiles).where("lang is not null")
    usable = found.where((F.col("texts") >= LEAST_TEXTS) | F.col("length").isNull()).withColumnRenamed("length", "near").drop("texts")
    distance = F.struct(F.col("near").isNull(), F.abs(F.col("near") - F.col("length")), F.col("near"))
    return found.where("length is not null").select("lang", "length").join(usable, "lang").groupBy("lang", "length").agg(
        *[F.min_by(f"{m}_band", distance).alias(f"{m}_band") for m in MEASURES])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          folder: str | None = None, band: float = BAND) -> DataFrame:
    """Measures of every document and whether it is kept.

    Counts are over whole texts; null, empty and blank texts have no words and
    fail. ``token_entropy`` is relative to the most that so many tokens can
    have. Bands come from all documents of a language and a length (to a factor
    of two) that pass the count rules, as short texts vary more; where these are
    few, from the nearest length. A null language is one of its own. Repeated rows are judged each for
    itself, and other columns are ignored.
    """
    folder = tokenizer_folder(folder)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = 0
            for block in blocks(batch.column(2)):
                yield pa.RecordBatch.from_arrays(
                    [c.slice(seen, len(block)) for c in batch.columns[:2]] + [pa.array(c) for c in measure_block(block, folder)],
                    names=[c.split()[0] for c in SCHEMA.split(", ")])
                seen += len(block)

    measured = stored(docs.select(F.col(id_col).cast("long"), F.col(lang_col).cast("string"), F.col(text_col)).mapInArrow(measure, SCHEMA), "measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > REPEATED * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("lang", F.coalesce("lang", F.lit(""))).withColumn(
        "length", F.floor(F.log2(F.col("n_words") + 1)))
    bands = _bands(judged.where("not base_failed"))
    inside = F.lit(True)
    for m, least in MEASURES.items():
        low, middle, high = (F.col(f"{m}_band")[i] for i in range(3))
        # A language whose documents are nearly alike still gets a band of some width.
        inside &= F.abs(F.col(m) - middle) <= F.greatest(band * (high - low), F.lit(least))
    return judged.join(bands, ["lang", "length"], "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop(
        "length", *[f"{m}_band" for m in MEASURES])
