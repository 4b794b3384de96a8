"""Scores, languages, toxicity, quality and personal data. All texts, numbers
and addresses are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from geolake.llm import language, language_model, pii, token_quality, toxicity
from geolake.llm.text import blocks

SCHEMA = "doc_id long, text string, lang string, n_tokens int"
SOUNDS = {"aa": ["the", "thing", "other", "with", "that"], "bb": ["über", "sch", "ein", "nicht", "und"]}


def text_in(lang: str, seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 2))) for _ in range(words))


def rows():
    made = [(i, text_in("ab"[i % 2] * 2, i), "ab"[i % 2] * 2, 0) for i in range(60)]
    return made + [(100, None, "aa", 0), (101, "", None, 0), (102, "123 456", "bb", 0), (103, made[0][1], "aa", 0)]


def test_base_score_is_exact_and_context_helps(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    docs = spark.createDataFrame(rows(), SCHEMA)
    model = language_model.fit(docs.where("doc_id % 5 != 1"))
    counts, texts = Counter(), {}
    for key, text, _, _ in rows():
        texts[key] = [*(text or "").encode().lower().split(), None]
        if key % 5 != 1:
            counts.update(texts[key])
    total = sum(counts.values()) + (len(counts) + 1) / 2
    gain = 0
    for r in language_model.score_documents(docs, model).collect():
        words = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / total) for w in words), rel_tol=1e-9)
        gain += r["score"] - r["base_score"]
    assert gain > 0


def test_rare_kinds_of_text_teach_the_network_too(spark, monkeypatch):
    """One text in fifty counts upwards; none of the few that the network starts with does."""
    counting = [" ".join(f"n{(seed + i) % 12}" for i in range(80)) for seed in range(60)]
    made = [(i, counting[i // 50] if i % 50 == 0 else text_in("aa", i), None, 0) for i in range(2000)]
    docs = spark.createDataFrame(made, SCHEMA).repartition(4).persist()
    unseen = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(counting[40:])], SCHEMA)

    def total(model):
        return sum(r["score"] for r in language_model.score_documents(unseen, model).collect())

    learned = total(language_model.fit(docs, sample=20))
    monkeypatch.setattr(language_model, "learn_from_all", lambda texts, vocabulary, start: start.net)
    assert learned > total(language_model.fit(docs, sample=20))


def test_network_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    classes, before = rng.integers(0, 9, 500), rng.integers(0, 9, (language_model.CONTEXT, 500))
    net = language_model.train(classes, before, np.bincount(classes, minlength=9).astype(float)).net
    each = [np.exp(net.log_probability(np.full(500, c), before)) for c in range(9)]
    assert np.allclose(sum(each), 1, atol=1e-5)


def test_languages_are_told_apart(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = language.identify(F.col("text"), language.fit(docs.where("doc_id % 3 != 1")))
    got = {r[0]: r[1] for r in docs.select("doc_id", found).collect()}
    assert all(got[i]["lang"] == "ab"[i % 2] * 2 and not got[i]["rejected"] for i in range(60))
    assert all(got[i]["lang"] == "und" and got[i]["rejected"] and got[i]["score"] == 0 for i in (100, 101, 102))
    nothing = language.identify(F.col("text"), language.fit(docs.where("false")))
    assert {r[0]["lang"] for r in docs.select(nothing).collect()} == {"und"}


def test_long_texts_like_no_language_are_rejected_despite_odd_ones(spark):
    rng = random.Random(5)
    odd = [(200 + i, "".join(rng.choice("qxzjvkw") for _ in range(5)), "ab"[i % 2] * 2, 0) for i in range(12)]
    known = [(i, text_in("ab"[i % 2] * 2, i), "ab"[i % 2] * 2, 0) for i in range(120)]
    letters = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(2000))
    signs = " ".join("".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(2)) for _ in range(2000))
    found = language.identify(F.col("text"), language.fit(spark.createDataFrame(known + odd, SCHEMA)))
    docs = spark.createDataFrame([*known, (900, letters, None, 0), (901, signs, None, 0), (902, text_in("aa", 902, 2000), None, 0)], SCHEMA)
    assert {r[0] for r in docs.select("doc_id", found["rejected"]).collect() if r[1]} == {900, 901}


def test_toxic_texts_are_learned(spark):
    made = [(i, text_in("aa", i) + (" you grobbling fool" if i % 6 == 0 else ""), "aa", 0) for i in range(240)]
    docs = spark.createDataFrame(made + [(900, None, None, 0), (901, "", None, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(180)] + [(185, None), (999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert all((got[i] >= 0.3) == (i % 6 == 0) for i in range(180, 240))
    assert got[900] == got[901] and 0 <= got[900] <= 1
    assert toxicity.fit(docs, labels.where("false")).weight.max() == 0


def with_two_terms(seed: int) -> tuple[list[str], np.ndarray]:
    """Made-up texts, one in sixteen with one odd word, one in four with another; a
    hundred have both, and only then does a word matter for the label."""
    rng, texts, toxic = random.Random(seed), [], []
    for i in range(16_000):
        one, other = i < 1000, i < 100 or 1000 <= i < 4900
        texts.append(" ".join([*(f"{rng.randrange(3000)}w" for _ in range(40)), *["grobble"] * one, *["zintari"] * other]))
        toxic.append(float(one and other or rng.random() < 0.1))
    return texts, np.array(toxic)


def test_words_that_are_toxic_only_together_are_found():
    def digest(texts):
        parts = [toxicity.terms(block) for block in blocks(pa.array(texts))]
        return [np.concatenate(p) for p in zip(*parts, strict=True)]

    texts, toxic = with_two_terms(1)
    model = toxicity.train(*digest(texts), toxic)
    unseen = digest(with_two_terms(2)[0])
    found = model.score(*unseen) >= 0.3
    assert found[:100].sum() >= 95 and found[100:].sum() <= 50
    model.factor[:] = 0
    assert (model.score(*unseen) >= 0.3)[:100].sum() < 50


def test_repeated_words_and_lines_are_counted(spark):
    text = "a b c d a b c x\na b c\n\n \na b c\nz" + " w" * 3
    docs = spark.createDataFrame([(1, text, "aa", 0), (2, None, None, 0), (3, "#*$ |é", "aa", 0), (4, text_in("bb", 1), "bb", 0)], SCHEMA)
    got = {r["doc_id"]: r for r in token_quality.judge(docs).collect()}
    words = text.split()
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    assert (got[1]["n_words"], got[1]["n_dup_lines"], got[1]["n_repeat_words"]) == (len(words), 1, len(covered))
    assert (got[2]["n_words"], got[2]["base_failed"], got[2]["kept"]) == (0, True, False)
    assert (got[3]["word_chars"], got[3]["n_symbols"]) == (5, 4) and got[4]["kept"]


def quality_of(spark, texts: list[str]) -> list:
    docs = spark.createDataFrame([(i, t, "aa", 0) for i, t in enumerate(texts)], SCHEMA)
    return sorted(token_quality.judge(docs).collect(), key=lambda r: r["doc_id"])


def varied(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Made-up words, some of them far more frequent than others."""
    rng = random.Random(seed)
    named = ["".join(rng.choice(["ka", "ter", "mi", "son", "lo", "ring", "ve", "da"]) for _ in range(3)) for _ in range(vocabulary)]
    return " ".join(named[int(vocabulary ** rng.random()) - 1] for _ in range(words))


def salad(seed: int, words: int, vocabulary: int) -> str:
    """A few made-up words in random order."""
    rng = random.Random(seed)
    named = varied(seed, 4 * vocabulary).split()
    named = sorted(set(named))[:vocabulary]
    return " ".join(rng.choice(named) for _ in range(words))


def test_few_words_in_random_order_are_rejected(spark):
    got = quality_of(spark, [varied(i, 1100) for i in range(60)] + [salad(99, 1100, 20)])
    assert not got[60]["base_failed"] and [r["doc_id"] for r in got if not r["kept"]] == [60]


def test_the_only_text_of_its_length_is_judged_too(spark):
    got = quality_of(spark, [varied(i, 1100) for i in range(60)] + [salad(98, 2200, 30), varied(97, 2200)])
    assert not got[60]["base_failed"] and [r["doc_id"] for r in got if not r["kept"]] == [60]


def test_patterns_and_the_field_find_personal_data():
    text = "a.b@c.de x@y @ 1.2.3.4 1.2.3.999 or 4111 1111 1111 1111 and 4111-1111-1111-1112, +1 (555) 010-9999 z@q.ru.%w@e.fr"
    found = [(pii.KINDS[k], text[a:b]) for k, a, b in pii.pattern_spans(text)]
    assert found == [("email", "a.b@c.de"), ("email", "z@q.ru"), ("email", ".%w@e.fr"), ("ip", "1.2.3.4"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert pii.pattern_spans("1" * 200_000 + "a" * 200_000 + "@" * 2000) == []
    card = "4111111111111111"
    known = [pii.graph(t, pii.pattern_spans(t)) for t in [f"paid {card} on day {i}, again {card}." for i in range(40)]]
    twice = f"card {card} was read as {card} {card} there"
    base, all_found = pii.all_spans(twice, pii.train(known))
    assert len(base) == 1 and len(all_found) == 2 and twice[all_found[1][1]:all_found[1][2]] == f"{card} {card}"


def test_numbers_that_patterns_miss_are_found_by_likeness():
    """All numbers and addresses are made up for the test."""
    rng = random.Random(8)

    def phone() -> str:
        return f"{rng.randint(11, 99)}{rng.randint(10 ** 9, 10 ** 10 - 1)}"

    def text(number: str, *more: str) -> str:
        return f"write a{rng.random():.3f}@mail.ex or call +{number[:2]} {number[2:5]} {number[5:]} on day {rng.randint(1, 28)} {' '.join(more)}"

    known = [text(number, f"or +{number}, order {phone()}") for number in (phone() for _ in range(300))]
    field = pii.train([pii.graph(t, pii.pattern_spans(t)) for t in known])
    for _ in range(100):
        number, other = phone(), phone()
        again = text(number, f"the form says {number}, order {other} and order {other}")
        base, found = pii.all_spans(again, field)
        assert [again[a:b] for kind, a, b in found if (kind, a, b) not in base] == [number]
        assert pii.all_spans(f"order {other} and order {other}, part {number}", field) == ([], [])


def test_masking_keeps_other_text(spark):
    docs = spark.createDataFrame([(1, "mail é a@b.cd now", None, 0), (2, None, None, 0), (3, "", None, 0)], SCHEMA)
    masked = docs.select("doc_id", pii.mask_personal_data(F.col("text"), pii.fit(docs))).collect()
    assert {tuple(r) for r in masked} == {(1, "mail é <EMAIL> now"), (2, None), (3, "")}


def test_terms_are_distinct_for_each_text():
    found, count = toxicity.terms(next(blocks(pa.array(["b a b", None, "", "a"]))))
    assert count.tolist() == [4, 0, 0, 2] and len(found) == 6
