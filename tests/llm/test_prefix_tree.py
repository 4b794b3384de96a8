"""The tree of conversation beginnings against a tree built in memory.
All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from geolake.llm import prefix_tree, queries

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def in_memory(rows):
    """Nodes as (conv_id, depth, parent's conv_id, conversations, children, leaves, bytes saved, conversations that end)."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv] += [] if (turn, role, text) == (None, None, None) else [((turn is not None, turn or 0), role or "", text or "")]
    talks = {conv: tuple((role, text) for _, role, text in sorted(said)) for conv, said in turns.items()}
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    out = []
    for start, convs in members.items():
        below = [s for s in members if s[:len(start)] == start]
        parents = {s[:-1] for s in below if s}
        out.append((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs),
                    sum(len(s) == len(start) + 1 for s in below), sum(s not in parents for s in below),
                    sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in below if s),
                    sorted(c for c in convs if len(talks[c]) == len(start))))
    return sorted(out)


def digest(convs):
    return hashlib.sha256(",".join(map(str, convs)).encode()).hexdigest()


@pytest.mark.parametrize("height", [1, 2, 3, None])
def test_totals_equal_a_tree_built_in_memory(spark, height):
    rng = random.Random(5)
    rows = [(conv, turn, ("user", "bot")[turn % 2], rng.choice(["yes", "nö", ""]), "x", "y")
            for conv in range(60) for turn in range(rng.randint(1, 9))]
    rows += [(100, None, None, "first"), (100, 0, "user", None), (101, 0, "user", "late"), (101, None, "user", "early"),
             (102, None, None, None), (103, 0, None, None), (103, None, None, None), (None, 0, "user", "nobody")]
    rows = [(*r, None, None)[:6] for r in rows]
    tree = prefix_tree.build(spark.createDataFrame(rows, SCHEMA).repartition(3), height)
    ends = defaultdict(list)
    for node, conv in tree.ends.collect():
        ends[node].append(conv)
    got = [(*r[1:], sorted(ends[r[0]])) for r in tree.nodes.collect()]
    assert sorted(got) == in_memory(rows)


def test_long_lists_are_digested_in_numeric_order(spark):
    rows = [("a", n) for n in range(-300, 2000, 3)] + [("b", 10**12), ("b", 7)]
    got = dict(tuple(r) for r in queries.digest_lists(spark.createDataFrame(rows, "k string, n long").repartition(5), "k", "n").collect())
    assert got == {"a": digest(range(-300, 2000, 3)), "b": digest([7, 10**12])}


def test_no_conversations_give_no_nodes(spark):
    assert queries.shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0
