"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A text's fingerprint has a bit set where most of its word shingles' hashes have
it. Fingerprints are cut into six blocks: two that differ in at most three bits
agree in at least three blocks, so joining on every choice of three finds all
close pairs and the Hamming distance confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geolake.llm.components import connected
from geolake.llm.storage import stored
from geolake.llm.text import blocks, flat

SEED = 42
# Cells with more members are split by finer blocks.
CELL = 512


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, or of all words if fewer."""
    found = text.lower().split()
    if not found:
        return []
    size = np.fromiter(map(len, found), np.int64, len(found))
    start = np.cumsum(size + 1) - size - 1
    last = min(words, len(found)) - 1
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in
            zip(start[:len(found) - last].tolist(), (start + size)[last:].tolist(), strict=True)]


def fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """The 64-bit fingerprint of every text; zero for texts without words."""
    out = [np.zeros(0, np.uint64)]
    for block in blocks(texts, limit=1 << 20):
        data, offsets = flat(block)
        raw, edges = data.tobytes(), offsets.tolist()
        hashes = [shingle_hashes(raw[a:b], words) for a, b in zip(edges, edges[1:], strict=False)]
        count = np.fromiter(map(len, hashes), np.int64, len(hashes))
        prints = np.zeros(len(hashes), np.uint64)
        some = np.flatnonzero(count)
        if len(some):
            joined = np.fromiter((h for part in hashes for h in part), "<u8", int(count.sum()))
            bits = np.unpackbits(joined.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes = np.add.reduceat(bits, (np.cumsum(count) - count)[some], axis=0, dtype=np.int32)
            prints[some] = np.packbits(votes * 2 > count[some, None], axis=1, bitorder="little").view("<u8")[:, 0]
        out.append(prints)
    return np.concatenate(out)


def fingerprint(text: Column, words: int) -> Column:
    """Fingerprint of a text column, as a signed long."""
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, words).view(np.int64))

    return arrow_udf(compute, "long")(text)


def kept_bits(bits: list[int], parts: int, free: int) -> list[int]:
    """Masks that each leave out ``free`` of ``parts`` even parts of ``bits``:
    numbers that differ in at most ``free`` of these bits agree under one."""
    split = [bits[len(bits) * i // parts:len(bits) * (i + 1) // parts] for i in range(parts)]
    masks = []
    for out in combinations(range(parts), free):
        masks.append(sum(1 << b for i, part in enumerate(split) if i not in out for b in part))
    return masks


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are close.

    ``prints`` has the columns node and fingerprint, each fingerprint once.
    Within a cell every connected set is linked to its smallest node, so
    crowded cells give as many links as they have members, not all pairs.
    """
    coarse = kept_bits(list(range(64)), 2 * distance, distance)
    fine = [[m | mask for m in kept_bits([b for b in range(64) if not mask >> b & 1], distance + 5, distance)] for mask in coarse]
    keyed = (prints.select("node", "fingerprint", F.posexplode(F.array(*map(_signed, coarse))).alias("choice", "mask"))
             .withColumn("kept", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    crowded = keyed.groupBy("choice", "kept").agg(F.count("*").alias("members")).where(F.col("members") > CELL)
    finer = F.element_at(F.array(*[F.array(*map(_signed, masks)) for masks in fine]), F.col("choice") + 1)
    masks = F.when(F.col("members").isNull(), F.array("mask")).otherwise(finer)
    cells = (keyed.join(crowded, ["choice", "kept"], "left")
             .select("choice", "node", "fingerprint", F.posexplode(masks).alias("part", "mask"))
             .groupBy("choice", "part", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("kept"))
             .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("prints"))
             .where(F.size("nodes") > 1).select("nodes", "prints"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for nodes, values in zip(batch.column(0), batch.column(1), strict=True):
                nodes, values = nodes.values.to_numpy(), values.values.to_numpy().view(np.uint64)
                order = np.argsort(nodes)
                for root, members in _connected_sets(nodes[order], values[order], distance):
                    a += [root] * len(members)
                    b += members
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return cells.mapInArrow(link, "a long, b long").distinct()


def _connected_sets(nodes: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[int, list[int]]]:
    """For each connected set of ascending ``nodes``, the first and the others."""
    left = np.arange(len(nodes))
    while len(left):
        root, left, reached, at = left[0], left[1:], [], [left[0]]
        while at and len(left):
            near = np.bitwise_count(values[left] ^ values[at.pop()]) <= distance
            found = left[near].tolist()
            left = left[~near]
            reached += found
            at += found
        if reached:
            yield int(nodes[root]), nodes[reached].tolist()


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                          distance: int = 3) -> DataFrame:
    """One row for each document: doc_id, fingerprint (long) and component_id,
    the smallest id reachable over fingerprints at most ``distance`` bits apart.

    Null, empty and blank texts have fingerprint zero and link like any other.
    Rows that repeat an id keep their own fingerprint. An empty table gives no
    rows; other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(F.col(text_col), words).alias("fingerprint")),
                    "fingerprints")
    # Copies share a fingerprint, so groups of them are one node from here on.
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    roots = connected(close_links(nodes, distance))
    groups = nodes.join(roots.groupBy("node").agg(F.min("root").alias("root")), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
