"""The operators applied to the stored tables, one function for each result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.llm import (decontamination, exact_copies, language, language_model, packing, periodic_runs, pii, prefix_tree, simhash,
                         spans, token_quality, token_store, toxicity)
from geolake.session import fresh_location
from geolake.sources.tables import read_table


def fold(folds: int) -> Column:
    """A repeatable fold of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = language_model.fit(docs.where(fold(5) != 1))
    return language_model.score_documents(docs, model).select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", pii.find_personal_data(F.col("text"), pii.fit(docs)).alias("found"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("found.spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("found.patterns"), 256).alias("base_sha256"), joined("found.spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it is in."""
    groups = simhash.group_near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, token measures and verdict for every document."""
    judged = token_quality.judge(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "chars_per_token", "fallback_share", "token_entropy")


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents, one row for each pair."""
    docs = read_table(spark, root, "documents")
    model = decontamination.fit(docs, read_table(spark, root, "benchmark"))
    found = docs.select("doc_id", F.explode(decontamination.leaks(F.col("text"), model)).alias("leak"))
    return found.select("doc_id", F.col("leak.item").cast("long").alias("item_id"), "leak.cosine", "leak.overlap", "leak.answer")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the sentences that an earlier one has too, and how much it lost."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return spans.remove_repeats(docs, report=True)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    model = language.fit(docs.where(fold(3) != 1))
    found = docs.select("doc_id", (fold(3) == 1).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(fold(4) != 2))
    scored = docs.select("doc_id", (fold(4) == 2).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store and digest what it gives back."""
    path = fresh_location(spark, "token-store")
    token_store.write_store(read_table(spark, root, "documents"), path)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def digest_lists(rows: DataFrame, key: str, value: str) -> DataFrame:
    """SHA-256 of each key's integers in ascending order, joined by commas, as
    ``digest``. A list may be of any length: it is joined in short pieces all
    over the cluster, and a task then reads the pieces one after the other."""
    pieces = rows.groupBy(key, F.floor(F.col(value) / 256).alias("piece")).agg(F.array_sort(F.collect_list(value)).alias("part"))
    pieces = pieces.select(key, F.array_join(F.col("part").cast("array<string>"), ",").alias("part"), "piece")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, current, hashed = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if hashed is not None and at == current:
                    hashed.update(b"," + part.encode())
                    continue
                if hashed is not None:
                    done.append((current, hashed.hexdigest()))
                current, hashed = at, hashlib.sha256(part.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             [key, "digest"])
        if hashed is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([hashed.hexdigest()])], [key, "digest"])

    kind = rows.schema[key].dataType.simpleString()
    return pieces.repartition(key).sortWithinPartitions(key, "piece").mapInArrow(digest, f"{key} {kind}, digest string")


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with totals for all that
    begin so and a digest of those that end there."""
    tree = prefix_tree.build(turns)
    nodes = tree.nodes.join(digest_lists(tree.ends, "node", "conv_id"), "node", "left")
    return nodes.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_copies.find_copies(read_table(spark, root, "documents"))


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """Number of stretches in every document that repeat the same words over and
    over, the longest one, and digests of all and of the text without repeats."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("most"),
                         F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("most.start"), F.col("most.length"), -F.col("most.period")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
