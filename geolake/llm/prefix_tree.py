"""The tree of conversation beginnings, with totals for every subtree.

Every distinct beginning of a conversation is a node; conversations that start
alike share nodes, so the tree shows what could be stored or computed once.
Totals are rolled up in bands of a fixed number of depths: a node first adds its
values to its ancestors in its own band only, then the finished totals of each
band's topmost nodes go to the band above. A node is thus copied at most
``height`` times, and there are as many rounds as bands, however deep the tree.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolake.llm.storage import stored

LEAST_HEIGHT = 16


class PrefixTree(NamedTuple):
    """``nodes`` has node (a 128-bit key), conv_id (the smallest that begins so),
    depth, parent_conv_id, n_convs, n_children, n_leaves and saved_bytes, what
    the subtree's last turns take beyond their first copy. ``ends`` has one
    (node, conv_id) for each conversation, where it ends."""

    nodes: DataFrame
    ends: DataFrame


def _steps(turns: DataFrame, height: int) -> DataFrame:
    """One row for each conversation and depth, with the node reached there and
    the nodes before it as far up as two bands need."""
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    said = turns.where("conv_id is not null and coalesce(string(turn), role, text) is not null").select(
        "conv_id", F.lit(True).alias("said"), "turn", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"),
        F.octet_length(content[1]).cast("long").alias("bytes"))
    roots = turns.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(False), F.lit(None), F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "a", "b")
    rows = said.union(roots).withColumn("depth", F.row_number().over(order) - 1)
    # The key of a beginning: the hashes of its turns, each with its depth, combined.
    rows = rows.withColumn("node", F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), "depth", "a", "b")).over(order).alias(name)
                                              for seed, name in enumerate("ab")]))
    return rows.select("conv_id", "depth", "node", "bytes", F.lead("conv_id").over(order).isNull().alias("last"),
                       F.collect_list("node").over(order.rowsBetween(-height, 0)).alias("path"))


def build(turns: DataFrame, height: int | None = None) -> PrefixTree:
    """Build the tree over ``turns`` (integer conv_id, turn, role, text).

    Turns are ordered by number, null first; turns with the same number by a hash
    of their content. A null role or text is empty. A row with nothing but a
    conv_id is no turn and only says that the conversation exists; rows without
    one are left out. Other columns are ignored. An empty table gives no nodes.
    ``height`` is the number of depths in a band; by default it grows with the
    square root of the depth, so that rounds and copies both stay few.
    """
    if height is None:
        longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        height = max(LEAST_HEIGHT, isqrt(longest))
    steps = stored(_steps(turns, height), "conversation-steps")
    place = F.col("depth") % height
    nodes = stored(
        steps.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
            F.min("bytes").alias("bytes"), F.bool_and("last").alias("leaf"), F.any_value("path").alias("path"))
        .withColumn("parent", F.when(F.col("depth") > 0, F.try_element_at("path", F.lit(-2))))
        .withColumn("band", F.reverse(F.slice(F.reverse("path"), 1, place + 1)))
        .withColumn("above", F.when((place == 0) & (F.col("depth") > 0), F.slice("path", 1, height)))
        .drop("path"), "conversation-nodes")

    def adds(node: Column, leaves: Column, saved: Column, children: int) -> Column:
        return F.struct(node.alias("node"), leaves.alias("leaves"), saved.alias("saved"), F.lit(children).cast("long").alias("children"))

    # Each node adds to its band's ancestors, itself included, and counts as a child of its parent.
    none = F.lit(0).cast("long")
    leaves, saved = F.col("leaf").cast("long"), (F.col("n_convs") - 1) * F.col("bytes")
    added = nodes.select(F.explode(F.concat(F.transform("band", lambda n: adds(n, leaves, saved, 0)),
                                            F.array(adds(F.col("parent"), none, none, 1)))).alias("add")).select("add.*")
    totals = [F.sum(c).alias(c) for c in ("leaves", "saved", "children")]
    parts = [stored(added.where("node is not null").groupBy("node").agg(*totals), "conversation-totals")]
    for band in range((nodes.agg(F.max("depth")).first()[0] or 0) // height, 0, -1):
        # What lies below a band's topmost nodes is complete by now: their own band, and what the last round brought.
        complete = parts[0].union(parts[-1]) if len(parts) > 1 else parts[0]
        tops = nodes.where(F.col("depth") == band * height).select("node", "above").join(complete, "node")
        parts.append(stored(tops.select(F.explode("above").alias("node"), "leaves", "saved", none.alias("children"))
                            .groupBy("node").agg(*totals), "conversation-totals"))
    sums = parts[0] if len(parts) == 1 else reduce(DataFrame.union, parts).groupBy("node").agg(*totals)

    parents = nodes.where("not leaf").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(sums, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"))
    return PrefixTree(tree, steps.where("last").select("node", "conv_id"))
