"""Near-duplicates, repeated passages and leaked passages against brute force.
All texts are made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from geolake.llm import components, decontamination, queries, simhash, spans
from geolake.llm.text import blocks

SCHEMA = "doc_id long, text string, run int"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu") for b in ("ta", "re", "so", "vi") for c in ("", "n", "s")]


def prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choice(WORDS) for _ in range(8)).capitalize() + "." for _ in range(sentences))


def test_fingerprints_follow_their_definition():
    texts = [None, "", " \n", "One", "a b", "A b  c\td", prose(1), prose(2).upper()]
    for text, got in zip(texts, simhash.fingerprints(pa.array(texts, pa.string()), 3).tolist(), strict=True):
        words = (text or "").lower().split()
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        assert got == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force_even_in_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 4)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:12]:
        for _ in range(8):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = sorted(prints)
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, fingerprint long")
    roots = dict(tuple(r) for r in components.connected(simhash.close_links(rows, 3)).collect())
    assert [roots.get(i, i) for i in range(len(prints))] == group


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = dict(tuple(r) for r in components.connected(links).collect())
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_copies_nulls_and_empty_tables_are_grouped(spark):
    rows = [(5, prose(4), 0), (3, prose(4), 0), (9, None, 0), (8, "", 0), (7, prose(5), 0)]
    got = {r["doc_id"]: r["component_id"] for r in simhash.group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {5: 3, 3: 3, 9: 8, 8: 8, 7: 7}
    assert simhash.group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passages_go_everywhere_but_first(spark):
    passage = prose(10, 8)
    rows = [(1, f"{prose(11)} {passage} {prose(12)}", 0), (2, f"{prose(13)} and {passage} {prose(14)}", 0), (3, prose(15), 0),
            (4, None, 0), (5, "", 0), (6, "Short. Text.", 0), (7, "Short. Text.", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = spans.find_repeats(docs).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(2, 1)}
    cleaned = {r["doc_id"]: r["text"] for r in spans.remove_repeats(docs).collect()}
    assert {k: v for k, v in cleaned.items() if k != 2} == {k: t for k, t, _ in rows if k != 2}
    left = passage.split(". ")[2:-1]
    assert not any(s in cleaned[2] for s in left) and cleaned[2].startswith(prose(13)) and cleaned[2].endswith(prose(14))


def test_repeated_passages_are_cut_from_every_document(spark, scratch):
    passage = prose(10, 8)
    rows = [(1, f"{prose(11)} {passage}"), (2, f"{prose(13)} {passage}"), (3, prose(15)), (4, None), (5, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_passages(spark, scratch).collect()}
    assert {i: r.text for i, r in got.items() if i != 2} == {i: t for i, t in rows if i != 2}
    assert all((r.repeated_runs, r.removed_sentences, r.first_doc_id) == (0, 0, None) for i, r in got.items() if i != 2)
    assert got[2].text.startswith(prose(13)) and not any(s in got[2].text for s in passage.split(". ")[1:])
    assert got[2].repeated_runs >= 1 and got[2].removed_sentences >= 7 and got[2].first_doc_id == 1


def test_ids_with_several_texts_lose_only_what_repeats(spark):
    shared, own = prose(10, 8), prose(16)
    rows = [(1, shared, 0, "a"), (2, f"{prose(17)} {shared}", 0, "b"), (2, own, 0, "c"), (2, own, 0, "c"), (3, None, 0, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run int, _repeated string")
    left = {r["_repeated"]: r["text"] for r in spans.remove_repeats(docs).collect()}
    assert left.keys() == set("abcd") and left["a"] == shared and left["c"] == own and left["d"] is None
    assert left["b"].startswith(prose(17)) and len(left["b"]) < len(prose(17)) + len(shared) / 2


def test_leaks_are_found_whole_and_paraphrased(spark):
    items = [(i, prose(20 + i, 4)) for i in range(12)] + [(90, None), (91, "too short")]
    changed = items[1][1].split()
    changed[3], changed[17] = "other", "words"
    rows = [(1, f"{prose(40)} {items[0][1]} {prose(41)}", 0), (2, f"{prose(42)} {' '.join(changed)}", 0), (3, prose(43), 0), (4, None, 0), (5, "", 0)]
    docs = spark.createDataFrame(rows + [(100 + i, f"plain filler {i}", 0) for i in range(300)], SCHEMA)
    model = decontamination.fit(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r[0]: [x["item"] for x in r[1]] for r in docs.select("doc_id", decontamination.leaks(docs["text"], model)).collect() if r[1]}
    assert got == {1: ["0"], 2: ["1"]}
    none = decontamination.fit(docs, spark.createDataFrame([], "item_id long, text string"))
    assert all(not r[0] for r in docs.select(decontamination.leaks(docs["text"], none)).collect())


def found_leaks(spark, texts: list[str], items: list[tuple[int, str]]) -> dict[int, list[str]]:
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    model = decontamination.fit(docs, spark.createDataFrame(items, "item_id long, text string"))
    return {r[0]: [x["item"] for x in r[1]] for r in docs.select("doc_id", decontamination.leaks(docs["text"], model)).collect() if r[1]}


def test_a_passage_in_a_third_of_the_documents_is_found_in_each(spark):
    items = [(i, prose(60 + i, 4)) for i in range(6)]
    texts = [f"{prose(200 + i)} {items[0][1] if i % 3 == 0 else ''} {prose(300 + i)}" for i in range(30)]
    assert found_leaks(spark, texts, items) == {i: ["0"] for i in range(0, 30, 3)}
    assert found_leaks(spark, texts[:1], items) == {0: ["0"]}


def test_passages_of_any_length_are_found(spark):
    items = [(i, prose(80 + i, sentences)) for i, sentences in enumerate((2, 12, 25, 60, 250))]
    texts = [f"{prose(400 + i, 9)} {text} {prose(500 + i, 9)}" for i, text in items]
    assert found_leaks(spark, texts + [f"plain filler {i}" for i in range(300)], items) == {i: [str(i)] for i, _ in items}


def test_short_passages_are_found_word_for_word(spark):
    items = [(0, "Five small words stand here"), (1, "two words"), (2, " "), (3, "five  SMALL words stand here")]
    texts = ["so five small words\nstand here too", "five small words stand", "here two words are", "Two words", "", "five small", "words stand here"]
    assert found_leaks(spark, texts, items) == {0: ["0", "3"], 3: ["1"]}


def test_large_benchmarks_and_long_texts_are_searched_in_parts(spark, monkeypatch):
    items = [(i, prose(80 + i, 3 + i)) for i in range(12)]
    texts = [" ".join(prose(600 + 20 * k + i, 5) + " " + text for i, text in items) for k in range(2)] + [prose(700, 9), "a" * 3000, None]
    whole = found_leaks(spark, texts, items)
    assert {k: sorted(v, key=int) for k, v in whole.items()} == {k: [str(i) for i, _ in items] for k in range(2)}
    for name, value in (("BLOCK", 4), ("PIECE", 500), ("PART", 64)):
        monkeypatch.setattr(decontamination, name, value)
    # Read one at a time, so that each counts as a long text.
    monkeypatch.setattr(decontamination, "blocks", lambda texts, limit=0, rows=0: blocks(texts, limit=1))
    assert {k: sorted(v) for k, v in found_leaks(spark, texts, items).items()} == {k: sorted(v) for k, v in whole.items()}


def test_common_words_is_the_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(30):
        a, b = rng.integers(0, 5, rng.integers(1, 20)), rng.integers(0, 5, rng.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_words(a, b) == table[-1, -1]
