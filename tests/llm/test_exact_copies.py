"""Equal documents and the filters that find them. All texts are made up."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from geolake.llm import exact_copies
from geolake.llm import quotient_filter as qf


@given(st.lists(st.lists(st.tuples(st.integers(0, (1 << 64) - 1), st.integers(1, 1 << 40)), max_size=40), min_size=1, max_size=4),
       st.integers(0, 12), st.integers(0, 4095))
def test_filters_give_back_and_merge_all_counts(filters, range_bits, prefix):
    prefix &= (1 << range_bits) - 1
    want, parts = {}, []
    for rows in filters:
        held = {}
        for value, times in rows:
            value = (prefix << (64 - range_bits)) | (value & ((1 << (64 - range_bits)) - 1))
            held[value] = times
            want[value] = want.get(value, 0)
        for value, times in held.items():
            want[value] += times
        counts = qf.Counts(np.array(sorted(held), np.uint64), np.array([held[v] for v in sorted(held)], np.int64))
        parts.append(qf.decode(qf.encode(counts, range_bits), range_bits, prefix))
        assert dict(zip(parts[-1].fingerprints.tolist(), parts[-1].times.tolist(), strict=True)) == held
    total = qf.merged(parts)
    assert total.fingerprints.tolist() == sorted(want)
    assert dict(zip(total.fingerprints.tolist(), total.times.tolist(), strict=True)) == want


@pytest.mark.parametrize("held", [3, 1 << 20])
def test_copies_equal_groups_made_in_memory(spark, monkeypatch, held):
    monkeypatch.setattr(exact_copies, "MOST_HELD", held)
    texts = [None, "", "a", "A", "a ", "same", "same", "same", "\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}", "x" * 200_000,
             "x" * 200_000, "x" * 199_999, *["hot"] * 40]
    rows = [(i * 7 % 101, text, "n", 1) for i, text in enumerate(texts)] + [(500, "same", "n", 1), (500, "same", "n", 1)]
    got = exact_copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, keep_id int").repartition(5)).collect()
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc)
    want = [(doc, max(g := groups[text or ""]), len(g), doc == max(g), hashlib.sha256((text or "").encode()).hexdigest()) for doc, text, *_ in rows]
    assert sorted(map(tuple, got)) == sorted(want)


def test_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    got = exact_copies.find_copies(spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (3, "b"), (None, "c")], schema)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 1, True), (0, 2, True), (0, 2, True), (3, 2, False), (3, 2, True)]
    assert exact_copies.find_copies(spark.createDataFrame([], schema)).count() == 0
