"""Documents whose texts are equal byte for byte.

Each task counts the fingerprints of its documents in counting quotient filters,
one for each range of the fingerprint space. The filters of a range are merged,
which leaves the fingerprints that occur more than once in the whole corpus. Only
documents with such a fingerprint have their texts read again and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm import quotient_filter
from geolake.llm.storage import stored

# Fingerprints that a task holds before it writes them out as filters, and that
# one range should hold after merging.
MOST_HELD = 1 << 20


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """Fingerprints that occur more than once in the long column ``fingerprint``,
    with the number of times. ``rows`` is about how many rows there are."""
    ranges = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // MOST_HELD))
    bits = min(20, (ranges - 1).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters(held: list[np.ndarray]) -> pa.RecordBatch:
            counts = quotient_filter.counted(np.concatenate(held))
            prefix = counts.fingerprints >> np.uint64(64 - bits) if bits else np.zeros(len(counts.times), np.uint64)
            found, first = np.unique(prefix, return_index=True)
            parts = [quotient_filter.encode(quotient_filter.Counts(counts.fingerprints[a:b], counts.times[a:b]), bits)
                     for a, b in zip(first, np.append(first[1:], len(prefix)), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(parts, pa.binary())], ["prefix", "filter"])

        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            size += len(batch)
            if size >= MOST_HELD:
                yield filters(held)
                held, size = [], 0
        if size:
            yield filters(held)

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, total = key[0].as_py(), quotient_filter.merged([])
        for batch in batches:
            total = quotient_filter.merged([total, *(quotient_filter.decode(f, bits, prefix) for f in batch.column("filter").to_pylist())])
        more = total.times > 1
        yield pa.RecordBatch.from_arrays([pa.array(total.fingerprints[more].view(np.int64)), pa.array(total.times[more])],
                                         ["fingerprint", "times"])

    filters = prints.select("fingerprint").mapInArrow(build, "prefix long, filter binary")
    return filters.groupBy("prefix").applyInArrow(merge, "fingerprint long, times long")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents with equal texts form a group, of which the one with the largest id
    stays. A null text is empty; empty texts equal one another. Rows that repeat
    both id and text count in ``group_size`` and share their verdict, as do rows
    without an id, which stay only where no other row has their text. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256")),
                    "fingerprints")
    repeated = stored(repeated_fingerprints(prints, prints.count()).select("fingerprint"), "repeated-fingerprints")
    # Grouping by the text itself compares whole texts, and leaves one row for each text before anything is shuffled.
    suspects = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("fingerprint"))
    groups = suspects.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1").select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
                    "copies")
    found = prints.join(groups, ["fingerprint", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
