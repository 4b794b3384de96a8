"""Personal data in texts: patterns, and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, payment cards and phone numbers. The
random field then labels the other words with digits: neighbours influence each
other, and so do equal or similar words anywhere in the document, so a number
that is a phone number in one place is one wherever it stands, however it is
written there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

KINDS = ("email", "ip", "card", "phone")
# Texts with digits that the field is trained on, chosen by a hash of the id.
SAMPLE = 3000
ROUNDS = 12
SURE = 0.9
# Features that say what a word is by its own form: '@', a right check digit, the
# parts of an address, a leading '+'.
MARKS = [1, 6, 7, 8]

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SUSPECT = re.compile(r"[0-9@]")
_OTHER = re.compile(r"[^0-9]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of a local part, '@' and a domain with a dot. Going from '@' to
    '@' keeps the time linear in a long run of characters of a local part."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            out.append((start, done))
        at = text.find("@", done)
    return out


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all matches in code points, by kind, then start."""
    out = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_OTHER.sub("", m[0])) <= 15:
            out.append((3, *m.span()))
    return out


@dataclass
class Graph:
    """The words of a text with a digit or '@', and each match of a pattern as one
    word: positions, features, labels (0 is none, then the kinds), whether a pattern
    fixed the label, and links of two types, between neighbours and between similar
    words."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    label: np.ndarray
    fixed: np.ndarray
    links: np.ndarray
    similar: np.ndarray


def _features(word: str) -> list[float]:
    digits = _OTHER.sub("", word)
    parts = word.split(".")
    return [1.0, "@" in word, any(c.isalpha() for c in word), len(digits) < 5, 9 <= len(digits) <= 15, 13 <= len(digits) <= 19,
            13 <= len(digits) <= 19 and luhn(digits), len(parts) == 4 and all(p.isdigit() and len(p) < 4 for p in parts),
            word[:1] in "+(", "=" in word]


def graph(text: str, found: list[Span]) -> Graph:
    spans, label, links, similar, seen, before = [], [], [], [], {}, None
    features = []
    order = sorted((a, b, kind) for kind, a, b in found)
    k = 0
    for m in _WORD.finditer(text):
        word = m[0].strip(".,;:!?\"'<>[]{}")
        if not word or not _SUSPECT.search(word):
            before = None
            continue
        a = m.start() + m[0].index(word)
        b = a + len(word)
        while k < len(order) and order[k][1] <= a:
            k += 1
        match = order[k] if k < len(order) and order[k][0] < b else None
        if match:
            if spans and spans[-1] == match[:2]:
                continue
            a, b = match[:2]
            word = text[a:b]
        i = len(spans)
        spans.append((a, b))
        features.append(_features(word))
        label.append(match[2] + 1 if match else 0)
        if before is not None:
            links.append((before, i))
            similar.append(False)
        digits = _OTHER.sub("", word)
        key = digits if len(digits) >= 7 else word.lower()
        if len(key) >= 4 and key in seen:
            links.append((seen[key], i))
            similar.append(True)
        seen[key] = before = i
    label = np.array(label, np.int64)
    return Graph(spans, np.array(features, np.float64).reshape(len(spans), -1), label, label > 0,
                 np.array(links, np.int64).reshape(-1, 2), np.array(similar, bool))


@dataclass
class Field:
    """Weights of the features for each label, and how much linked words gain
    from having the same label: neighbours and similar words."""

    weight: np.ndarray
    same: np.ndarray

    def beliefs(self, g: Graph) -> np.ndarray:
        """Label probabilities of every word by loopy message passing."""
        own = g.features @ self.weight
        own = np.where(g.fixed[:, None], np.where(np.arange(own.shape[1]) == g.label[:, None], 0, -50), own)
        source, target = np.concatenate([g.links, g.links[:, ::-1]]).T
        back = np.roll(np.arange(len(source)), len(g.links))
        gain = np.expm1(np.tile(self.same[g.similar.astype(int)], 2))[:, None]
        message = np.zeros((len(source), own.shape[1]))
        total = own
        for _ in range(ROUNDS if len(source) else 0):
            sent = total[source] - message[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            sent = np.log(sent.sum(axis=1, keepdims=True) + gain * sent)
            message = (message + sent - sent.mean(axis=1, keepdims=True)) / 2
            total = own.copy()
            np.add.at(total, target, message)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def train(graphs: list[Graph], steps: int = 300) -> Field:
    """Maximise the pseudo-likelihood of the patterns' labels: each word's label
    given its features and the labels of the words linked to it.

    Every word is learned twice, once without the marks that the patterns go by. It
    then counts as personal data only if it is like a word that has a pattern, so
    that the links have to tell. A word without a pattern that is like one with a
    pattern is neither an example nor a neighbour: it may be missed data.
    """
    kinds = len(KINDS) + 1
    graphs = [g for g in graphs if len(g.spans)]
    field = Field(np.zeros((len(_features("0")), kinds)), np.array([0.5, 2.0]))
    if not graphs:
        return field
    features, label = np.concatenate([g.features for g in graphs]), np.concatenate([g.label for g in graphs])
    near = np.zeros((2, len(label), kinds))
    known = np.ones(len(label), bool)
    base = 0
    for g in graphs:
        alike = g.links[g.similar]
        unsure = np.concatenate([alike[g.fixed[alike[:, b]], a] for a, b in ((0, 1), (1, 0))])
        own = np.ones(len(g.spans), bool)
        own[unsure[~g.fixed[unsure]]] = False
        known[base:base + len(own)] = own
        for a, b in ((0, 1), (1, 0)):
            use = own[g.links[:, b]]
            np.add.at(near, (g.similar[use].astype(int), g.links[use, a] + base, g.label[g.links[use, b]]), 1)
        base += len(own)
    features, label, near = features[known], label[known], near[:, known]
    plain = features.copy()
    plain[:, MARKS] = 0
    told = np.where(near[1, :, 1:].any(axis=1), label, 0)
    features, label, near = np.concatenate([features, plain]), np.concatenate([label, told]), np.tile(near, (1, 2, 1))
    truth = np.eye(kinds)[label]
    for _ in range(steps):
        score = features @ field.weight + np.tensordot(field.same, near, 1)
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = truth - chance / chance.sum(axis=1, keepdims=True)
        field.weight += 2.0 * (features.T @ error / len(label) - 1e-4 * field.weight)
        field.same = np.clip(field.same + 2.0 * (near * error).sum(axis=(1, 2)) / len(label), 0, 8)
    return field


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Field:
    """Train on at most ``sample`` texts that have digits."""
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
            .select("id").orderBy(F.xxhash64("id"), "id").limit(sample).distinct())
    texts = docs.join(F.broadcast(rows.withColumnRenamed("id", id_col)), id_col, "left_semi").select(F.col(text_col).alias("text"))

    def digest(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                g = graph(text or "", pattern_spans(text or ""))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in (g.features, g.label, g.links, g.similar)],
                                                 names=["features", "label", "links", "similar"])

    wide = len(_features("0"))
    found = texts.mapInArrow(digest, "features binary, label binary, links binary, similar binary").collect()
    graphs = []
    for r in found:
        label = np.frombuffer(r.label, np.int64)
        graphs.append(Graph([(0, 0)] * len(label), np.frombuffer(r.features).reshape(-1, wide), label, label > 0,
                            np.frombuffer(r.links, np.int64).reshape(-1, 2), np.frombuffer(r.similar, bool)))
    return train(graphs)


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with what the field adds."""
    found = pattern_spans(text)
    g = graph(text, found) if _SUSPECT.search(text) else None
    if g is None:
        return found, found
    if g.fixed.all() or not g.similar.any():
        return found, found
    chance = field.beliefs(g)
    label = np.where(chance.max(axis=1) >= SURE, chance.argmax(axis=1), 0)
    # Only words tied to another by likeness can be told from ordinary numbers.
    tied = np.zeros(len(label), bool)
    tied[g.links[g.similar].ravel()] = True
    added: list[Span] = []
    for i in np.flatnonzero((label > 0) & ~g.fixed & tied).tolist():
        kind, (a, b) = int(label[i]) - 1, g.spans[i]
        if added and added[-1][0] == kind and not text[added[-1][2]:a].strip():
            added[-1] = (kind, added[-1][1], b)
        else:
            added.append((kind, a, b))
    return found, sorted(found + added)


def find_personal_data(text: Column, field: Field) -> Column:
    """A struct of two arrays, patterns and spans (all), each of structs kind,
    start and end in code points. Null and empty texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(texts: pa.Array) -> pa.Array:
        both: tuple[list, list] = ([], [])
        for text in texts:
            for out, spans in zip(both, all_spans(text.as_py() or "", field), strict=True):
                out.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans])
        return pa.StructArray.from_arrays([pa.array(x, kind) for x in both], ["patterns", "spans"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return arrow_udf(find, f"struct<patterns: {spans}, spans: {spans}>")(text)


def mask_personal_data(text: Column, field: Field) -> Column:
    """The text with every span replaced by its kind, such as <EMAIL>. Spans that
    overlap are replaced once, by the kind that starts first. Nulls stay null."""
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py()
            done, parts = 0, []
            for kind, a, b in sorted(all_spans(text or "", field)[1], key=lambda s: s[1:]):
                if a >= done:
                    parts += [text[done:a], f"<{KINDS[kind].upper()}>"]
                done = max(done, b)
            out.append("".join(parts) + text[done:] if parts else text)
        return pa.array(out, pa.string())

    return arrow_udf(mask, "string")(text)
