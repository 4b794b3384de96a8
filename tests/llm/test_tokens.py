"""Token ids, packing and the token store give back what went in."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geolake.llm import packing, token_store, tokens

ODD = [None, "", " ", "\n", "  a  b\n\n c \n", "it's 12 o'clock, don't.", "a\xa0b  \xa0 c", "ÅÉß ıİ Σας", "日本語 text", "x" * 5000,
       "<|endoftext|> a", "see <|endoftext|> here", "b<|endoftext|><|startoftext|>c. <|endoftext|>", "café ﬁ ²", "\x1ca\x1fb", "🙂🙂 ok", "\r\n\r\nx", "word " * 3000]


@pytest.mark.parametrize("name", [tokens.BYTE_BPE, tokens.WORD_BPE])
def test_ids_equal_the_tokenizers(name):
    folder = tokens.tokenizer_folder()
    whole = Tokenizer.from_file(os.path.join(folder, name))
    got = []
    for ids, size in tokens.text_ids(pa.array(ODD * 2), name, folder):
        got += [part.tolist() for part in np.split(ids, np.cumsum(size)[:-1])]
    assert got == [e.ids for e in whole.encode_batch([t or "" for t in ODD * 2], add_special_tokens=False)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2 ** 64 - 1)), max_size=200))
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, np.uint64)
    assert token_store.unpack_ids(token_store.pack_ids(ids), len(ids)).tolist() == ids.tolist()


def test_store_keeps_documents_in_order(spark, scratch):
    rows = [(i * 7 % 16, text, 1) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3)
    token_store.write_store(docs, f"{scratch}/store")
    got = sorted(tuple(r) for r in token_store.read_store(spark, f"{scratch}/store").collect())
    assert [r[0] for r in got] == sorted(r[0] for r in rows)
    assert [r[1] for r in got] == np.cumsum([0] + [r[2] for r in got[:-1]]).tolist()
    assert all(np.frombuffer(r[3], "<u4")[-1] == 2 and len(r[3]) == 4 * r[2] for r in got)
    token_store.write_store(docs.where("false"), f"{scratch}/none")
    assert token_store.read_store(spark, f"{scratch}/none").count() == 0


def test_packing_places_every_id_once(spark):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(ODD)], "doc_id long, text string, length int")
    pieces = packing.pack_documents(docs).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(texts.get(p["doc_id"], b"")) // 4
        texts[p["doc_id"]] = texts.get(p["doc_id"], b"") + p["ids"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for key, ids in texts.items():
        size = {p["doc_tokens"] for p in pieces if p["doc_id"] == key}
        assert size == {len(ids) // 4} and zlib.crc32(ids[-4:]) == zlib.crc32(b"\1\0\0\0")
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE


def test_differencing_balances_and_windows_are_added():
    sizes = np.random.default_rng(1).integers(1, 1000, 300)
    sums = [sizes[w].sum() for w in packing.difference(sizes, 40)]
    assert sum(sums) == sizes.sum() and max(sums) - min(sums) < 0.01 * np.mean(sums)
    packed = packing.pack_group(np.array([60, 60, 60]), 100)
    assert sorted(i for w in packed for i in w) == [0, 1, 2] and len(packed) == 3
