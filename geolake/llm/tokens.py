"""Token ids of whole texts from public vocabularies, one encoder call a word.

The vocabularies used here never merge across white space, so a text's ids are
those of its words end to end. Every Python worker keeps the ids of words that
it has met in a table of fixed size (a word that loses its place is encoded
again when it returns), which makes encoding several times faster than handing
whole texts to the tokenizer and gives the same ids.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from geolake.llm.text import SPACE, blocks, expand, flat, hash_runs, split_words

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

# White space that byte-wise splitting does not see; texts with it are encoded whole.
_WIDE_SPACE = "\x85\xa0                　"


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder with the vocabulary files; TOKENIZER_DIR unless given."""
    return folder or os.environ["TOKENIZER_DIR"]


class WordIds:
    """Ids of byte runs, remembered in a direct-mapped table of fixed size."""

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], slots: int = 1 << 20, width: int = 8):
        self.encode, self.width, self.mask = encode, width, np.uint64(slots - 1)
        self.known = np.zeros(slots, np.uint64)
        self.count = np.zeros(slots, np.uint8)
        self.store = np.zeros(slots * width, np.uint16)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all runs end to end, and how many each run has."""
        hashed = hash_runs(data, start, end)
        slot = (hashed & self.mask).astype(np.int64)
        hit = self.known[slot] == hashed
        count, source = self.count[slot].astype(np.int64), slot * self.width
        missed = np.flatnonzero(~hit)
        new = np.zeros(0, np.uint16)
        if len(missed):
            fresh, at, back = np.unique(hashed[missed], return_index=True, return_inverse=True)
            raw = data.tobytes() if len(at) * 40 > len(data) else data
            runs = [bytes(raw[a:b]).decode("utf-8", "replace") for a, b in
                    zip(start[missed[at]].tolist(), end[missed[at]].tolist(), strict=True)]
            ids = self.encode(runs)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            new = np.fromiter((i for run in ids for i in run), np.uint16, int(sizes.sum()))
            before = np.cumsum(sizes) - sizes
            count[missed], source[missed] = sizes[back], before[back]
        each = np.repeat(hit, count)
        where = expand(source, count)
        out = np.empty(len(where), np.uint16)
        out[each] = self.store[where[each]]
        out[~each] = new[where[~each]]
        if len(missed):
            keep = np.flatnonzero(sizes <= self.width)
            place = (fresh[keep] & self.mask).astype(np.int64)
            _, last = np.unique(place, return_index=True)
            keep, place = keep[last], place[last]
            self.known[place], self.count[place] = fresh[keep], sizes[keep]
            self.store[expand(place * self.width, sizes[keep])] = new[expand(before[keep], sizes[keep])]
        return out, count


def _split_off(word: str) -> tuple[str, str]:
    """A word and the full stop or comma after it."""
    return (word[:-1], word[-1]) if word[-1:] in (".", ",") and len(word) > 1 else (word, "")


def _bpe(path: str, plain: Callable[[str], str | None]) -> tuple[Callable, Callable]:
    """Encoders for runs and for whole texts. ``plain`` gives the form that the
    vocabulary holds for runs of letters alone, which need no normalising or
    splitting, and None for others."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    marks = {m: tokenizer.encode(m, add_special_tokens=False).ids for m in (".", ",")} | {"": []}

    def whole(texts: list[str]) -> list[Sequence[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def runs(words: list[str]) -> list[Sequence[int]]:
        out: list = [None] * len(words)
        other = []
        for i, word in enumerate(words):
            core, mark = _split_off(word)
            form = plain(core)
            if form is None:
                other.append(i)
            else:
                out[i] = [t.id for t in model.tokenize(form)] + marks[mark]
        for i, ids in zip(other, whole([words[i] for i in other]), strict=True):
            out[i] = ids
        return out

    return runs, whole


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def word_encoder(folder: str, name: str) -> tuple[WordIds, Callable]:
    path = os.path.join(folder, name)
    letters = _byte_letters()
    if name == PIECE_BPE:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        encode = functools.partial(pieces.encode, num_threads=1)
        return WordIds(encode), encode
    if name == WORD_BPE:
        def plain(word: str) -> str | None:
            # Lower-casing maps one character to one below U+0130.
            if word.isalpha() and max(word) < "İ":
                return word.lower().encode().decode("latin-1").translate(letters)
            return None
    else:
        def plain(word: str) -> str | None:
            if (word[1:] if word[:1] == " " else word).isalpha():
                return word.encode().decode("latin-1").translate(letters)
            return None
    runs, whole = _bpe(path, plain)
    return WordIds(runs), whole


def _spaced_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs for vocabularies that keep white space: a word takes one space
    before it, and of other white space before a word the last character
    stands alone."""
    words = split_words(data, offsets, lower=False)
    head = np.zeros(len(data) + 1, bool)
    head[offsets[:-1]] = True
    cut = head.copy()
    led = words.start[~head[words.start]]
    cut[led - 1] = True
    cut[led[data[led - 1] != 0x20]] = True
    cut[words.end] = True
    start = np.flatnonzero(cut[:-1])
    return start, np.append(start[1:], len(data)) if len(start) else start, np.searchsorted(start, offsets)


def encode(texts: pa.Array, name: str, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids (unsigned 16-bit) of a block of texts end to end, and each text's
    number of ids. Null texts have none."""
    ids_of, whole = word_encoder(folder, name)
    data, offsets = flat(texts)
    if name == BYTE_BPE:
        start, end, first = _spaced_runs(data, offsets)
    else:
        words = split_words(data, offsets, lower=False)
        start, end, first = words.start, words.end, words.first
    ids, per_run = ids_of(data, start, end)
    before = np.concatenate([[0], np.cumsum(per_run)])
    size = before[first[1:]] - before[first[:-1]]
    if (data >= 0x80).any():
        odd = _wide(texts)
        if odd:
            parts = np.split(ids, np.cumsum(size)[:-1])
            for i, new in zip(odd, whole([texts[i].as_py() for i in odd]), strict=True):
                parts[i] = np.array(new, np.uint16)
                size[i] = len(new)
            ids = np.concatenate(parts)
    return ids, size


def _wide(texts: pa.Array) -> list[int]:
    import pyarrow.compute as pc

    return np.flatnonzero(pc.match_substring_regex(texts, f"[{_WIDE_SPACE}]").to_numpy(zero_copy_only=False)).tolist()


def text_ids(texts: pa.Array, name: str, folder: str):
    """For each block of texts: its ids end to end and each text's count."""
    for block in blocks(texts):
        yield encode(block, name, folder)
