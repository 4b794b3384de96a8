"""Repeating stretches against a search of all periods. All texts are made up."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from geolake.llm.periodic_runs import find_runs, runs_of, suspects
from geolake.llm.suffix_tree import Extensions


def by_trying_all(words, least_words=6, least_times=4):
    """Every run as (start, length, period), found by comparing the words with themselves at every distance."""
    n, out = len(words), []
    for period in range(1, n // least_times + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(least_words, least_times * period) and not any(
                    words[i + p:i + length] == words[i:i + length - p] for p in range(1, period)):
                out.append((i, length, period))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@given(st.lists(st.integers(1, 3), min_size=1, max_size=40), st.lists(st.integers(1, 3), min_size=1, max_size=7), st.integers(0, 8),
       st.integers(0, 40), st.sampled_from([(6, 4), (2, 2), (1, 3)]))
def test_runs_equal_trying_all_periods(around, repeated, times, at, least):
    words = around[:at] + repeated * times + around[at:]
    want = by_trying_all(words, *least)
    assert [tuple(r) for r in runs_of(np.array(words), *least).tolist()] == want
    low, high = suspects(np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.array([0, len(words)]), least[1])
    for start, length, _ in want:
        assert any(a <= max(0, start - 1) and b >= min(len(words), start + length + 1) for a, b in zip(low, high, strict=True))


@given(st.lists(st.integers(1, 3), min_size=2, max_size=30), st.data())
def test_common_extensions_equal_comparison(symbols, data):
    i, j = sorted(data.draw(st.lists(st.integers(0, len(symbols)), min_size=2, max_size=2, unique=True)))
    agree = next((k for k in range(len(symbols) - j) if symbols[i + k] != symbols[j + k]), len(symbols) - j)
    assert Extensions(np.array(symbols)).common(np.array([i, j]), np.array([j, i])).tolist() == [agree, agree]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    names = ["Ada", "ada", "bo", "c\N{LATIN SMALL LETTER E WITH ACUTE}", "d."]
    out = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "a\ta\n\na a\x0ba a ", "x y " * 40_000, "long " * 100_000 + "end",
           " ".join(str(i % 9000) for i in range(40_000))]
    for _ in range(60):
        part = [rng.choice(names) for _ in range(rng.randint(1, 9))]
        out.append("  ".join([rng.choice(names) for _ in range(rng.randint(0, 30))] + part * rng.randint(1, 9)
                             + [rng.choice(names) for _ in range(rng.randint(0, 30))]))
    return out


def test_documents_of_all_kinds(spark, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] * 2
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int").repartition(3)).collect()
    assert len(got) == len(rows)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        if len(words) > 1000:
            length, period = (len(words), len(set(words))) if words[-1] != "end" else (100_000, 1)
            want = [(0, length, period)]
        else:
            want = by_trying_all(words)
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapsed(words, want)


def test_empty_tables_have_no_runs(spark):
    assert find_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
