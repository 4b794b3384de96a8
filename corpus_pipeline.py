"""From raw documents to training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns a DataFrame. All but the last return the
columns of the documents. ``run`` writes every stage's result as Parquet to the
shared folder and hands it to the next, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.llm import decontamination, language, packing, pii, simhash
from geolake.llm.storage import stored
from geolake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are like no language learned from the others."""
    found = language.identify(F.col("text"), language.fit(docs))
    return docs.where(~found["rejected"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id; of several rows with that id, one."""
    groups = stored(simhash.group_near_duplicates(docs), "groups")
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Ids are rarely repeated, so only those that are have their texts sorted out.
    twice = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if twice.isEmpty():
        return kept
    return kept.join(twice, "doc_id", "left_anti").unionByName(kept.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    model = decontamination.fit(docs, read_table(spark, root, "benchmark"))
    return docs.where(F.size(decontamination.leaks(F.col("text"), model)) == 0)


def mask_private_spans(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; the length column follows the text."""
    masked = docs.withColumn("text", pii.mask_personal_data(F.col("text"), pii.fit(docs)))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_benchmarks),
    ("personal data", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
