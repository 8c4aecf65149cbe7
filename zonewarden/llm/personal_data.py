"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Patterns with checks (octets, digit counts, check digits) find well-formed cases; what they find stays.  A skip-chain
conditional random field then looks at every word that holds a digit or an at sign.  It knows each word's shape and
neighbours, ties words that stand side by side, and ties a word to its next repeat or near repeat in the document, however
far away.  Loopy message passing between them lets a number that is introduced as a phone number once be found where it
stands alone, or is written in another way.  The model learns from :mod:`labelled_contacts`.

A document is handled as a whole, in time and memory that grow with its length.  A null text holds nothing.  Rows that repeat
stay apart, each with its own result.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.llm.labelled_contacts import CUES, NOTES, filled
from zonewarden.llm.words import texts
from zonewarden.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Rounds of message passing; a label reaches as many ties far.
ROUNDS = 20
#: Weight of a pattern's finding in the model, which no context outweighs.
FOUND = 15.0
#: Messages are passed in documents of about so many words at once.
TOGETHER = 20000
#: A word is added if the model is at least so sure of its kind.
SURE = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*+")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CUE = {word: kind for kind, words in CUES.items() for word in words}
_EDGE = ".,;:!?'\"<>[]{}*|"

Span = tuple[int, int, int]  # start, kind as a number, end


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _octet(number: str) -> bool:
    return len(number.lstrip("0")) <= 3 and int(number[-3:]) <= 255


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, kind by kind from left to right, sorted by start, then kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(end, at + 1))
    for chain in _NUMBERS.finditer(text):
        if chain[0].count(".") >= 3:
            numbers, start = chain[0].split("."), chain.start()
            for i in range(0, len(numbers) - 3, 4):  # an address takes four numbers, whether it is a good one or not
                size = len(".".join(numbers[i:i + 4]))
                if all(map(_octet, numbers[i:i + 4])):
                    found.append((start, 1, start + size))
                start += size + 1
    for number in _DIGITS.finditer(text):
        digits = re.sub("[^0-9]", "", number[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((number.start(), 2, number.end()))
    for number in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", number[0])) <= 15:
            found.append((number.start(), 3, number.end()))
    return sorted(found)


class Marks(NamedTuple):
    """The words of one document that may be personal data: spans, features, ties, and what the patterns say of them."""

    spans: list[tuple[int, int]]
    features: list[list[str]]
    beside: list[tuple[int, int]]
    again: list[tuple[int, int]]
    known: list[int]


def _size(n: int) -> str:
    return next((str(top) for top in (0, 2, 4, 6, 8, 13, 19) if n <= top), "more")


def marks(text: str, base: list[Span]) -> Marks:
    """The words of ``text`` that hold a digit or an at sign."""
    words = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    places = [i for i, (a, b) in enumerate(words) if _MARKED.search(text, a, b)]
    plain = lambda i: text[slice(*words[i])].strip(_EDGE + "()=").lower() if 0 <= i < len(words) else ""
    spans, features, beside, again, known, last, covered = [], [], [], [], [], {}, 0
    rows: list[list[int]] = []  # words side by side, as one number may be written in several
    for i in places:
        row = rows[-1] if rows and rows[-1][-1] == i - 1 and words[i][0] == words[i - 1][1] + 1 else None
        if row is None:
            rows.append([i])
        else:
            row.append(i)
    for row in rows:
        digits = [re.sub("[^0-9]", "", text[slice(*words[i])]) for i in row]
        total = sum(map(len, digits))
        around = [f"row {_size(total)}", f"words {min(len(row), 5)}"]
        around += sorted({f"{_CUE[w]} announced" for i in range(row[0] - 3, row[0]) if (w := plain(i)) in _CUE})
        for at, i in enumerate(row):
            start, end = words[i]
            word = text[start:end]
            core = word.strip(_EDGE)
            own = ["any", f"digits {_size(len(digits[at]))}", f"row {_size(total)} digits {_size(len(digits[at]))}", *around]
            own += [f"has {c}" for c in "@+()-/:%$=#_," if c in core]
            own += ["letters"] if re.search(r"[^\W\d_]", core) else []
            own += [f"dots {min(core.count('.'), 4)}"]
            own += ["name@host"] if re.fullmatch(r"[^@\s]+@[^@\s]+", core) else []
            own += ["year"] if re.fullmatch(r"(19|20)[0-9]{2}", core) else []
            own += ["four octets"] if len(parts := re.split(r"[._-]", core)) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) < 256 for p in parts) else []
            own += ["colons"] if re.fullmatch(r"[0-9a-fA-F:]*::?[0-9a-fA-F:]*", core) and core.count(":") > 2 else []
            node = len(spans)
            if at:
                beside.append((node - 1, node))
            key = digits[at] if len(digits[at]) >= 5 and "@" not in word else core.lower()
            if len(key) >= 5:
                if key in last:
                    again.append((last[key], node))
                last[key] = node
            while covered < len(base) and base[covered][2] <= start:
                covered += 1
            over = next((kind for a, kind, b in base[covered:covered + len(KINDS)] if a < end and start < b), None)
            known.append(-1 if over is None else over)
            spans.append((start, end))
            features.append(own)
    return Marks(spans, features, beside, again, known)


class Model(NamedTuple):
    """Weights by feature and label (none, then the kinds), and of label pairs side by side and of repeats."""

    feature: dict[str, int]
    weight: np.ndarray
    beside: np.ndarray
    again: np.ndarray


class _Graph(NamedTuple):
    node: np.ndarray
    feature: np.ndarray
    known: np.ndarray
    beside: np.ndarray
    again: np.ndarray


def _graph(documents: list[Marks], feature: dict[str, int]) -> _Graph:
    """All words of several documents as one graph, in which documents are not tied to one another."""
    start = np.cumsum([0] + [len(d.spans) for d in documents])
    pairs = [(i + s, feature[f]) for d, s in zip(documents, start.tolist()) for i, own in enumerate(d.features) for f in own if f in feature]
    node, found = np.array(pairs, np.int64).reshape(-1, 2).T
    ties = [np.concatenate([np.zeros((0, 2), np.int64), *[np.array(t, np.int64).reshape(-1, 2) + s for t, s in zip(lists, start.tolist())]])
            for lists in ([d.beside for d in documents], [d.again for d in documents])]
    return _Graph(node, found, np.array([k for d in documents for k in d.known], np.int64), *ties)


def _normal(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def beliefs(graph: _Graph, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each label of each word, and of each pair of labels of each tie, after passing messages."""
    n, labels = len(graph.known), len(KINDS) + 1
    own = np.zeros((n, labels))
    np.add.at(own, graph.node, model.weight[graph.feature])
    known = np.flatnonzero(graph.known >= 0)
    own[known, graph.known[known] + 1] += FOUND
    ties = np.concatenate([graph.beside, graph.again])
    pair = np.concatenate([np.broadcast_to(w, (len(t), labels, labels)) for w, t in ((model.beside, graph.beside), (model.again, graph.again))])
    sent = np.zeros((2, len(ties), labels))  # to the second word of each tie, and to the first
    for _ in range(ROUNDS if len(ties) else 0):
        total = own.copy()
        np.add.at(total, ties[:, 1], sent[0])
        np.add.at(total, ties[:, 0], sent[1])
        forth = np.logaddexp.reduce((total[ties[:, 0]] - sent[1])[:, :, None] + pair, axis=1)
        back = np.logaddexp.reduce((total[ties[:, 1]] - sent[0])[:, None, :] + pair, axis=2)
        sent = (sent + _normal(np.stack([forth, back]))) / 2
    total = own.copy()
    np.add.at(total, ties[:, 1], sent[0])
    np.add.at(total, ties[:, 0], sent[1])
    both = (total[ties[:, 0]] - sent[1])[:, :, None] + (total[ties[:, 1]] - sent[0])[:, None, :] + pair
    return _normal(total), _normal(both.reshape(len(ties), labels * labels)).reshape(both.shape)


def fit(notes: list[str], copies: int = 4, steps: int = 150, rate: float = 0.1, decay: float = 0.002) -> Model:
    """Learn from labelled notes, each filled ``copies`` times, by the gradient of their likelihood."""
    rng = random.Random(1)
    documents, labels = [], []
    for text, marked in (filled(note, rng) for note in notes for _ in range(copies)):
        documents.append(marks(text, pattern_spans(text)))
        labels += [next((KINDS.index(k) + 1 for k, a, b in marked if a < end and start < b), 0) for start, end in documents[-1].spans]
    often = Counter(f for d in documents for own in d.features for f in own)
    feature = {f: i for i, f in enumerate(sorted(f for f, n in often.items() if n >= copies))}  # no made-up words
    graph, labels, size = _graph(documents, feature), np.array(labels), len(KINDS) + 1
    true = np.eye(size)[labels]
    weights = [np.zeros((len(feature), size)), np.zeros((size, size)), np.zeros((size, size))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        single, both = beliefs(graph, Model(feature, *weights))
        gap = (true - np.exp(single))[graph.node]
        slopes = [np.zeros_like(w) for w in weights]
        np.add.at(slopes[0], graph.feature, gap)
        split = len(graph.beside)
        for slope, ties, found in ((slopes[1], graph.beside, both[:split]), (slopes[2], graph.again, both[split:])):
            np.add.at(slope, (labels[ties[:, 0]], labels[ties[:, 1]]), 1)
            slope -= np.exp(found).sum(0)
        for i, slope in enumerate(slopes):
            slope = slope / len(documents) - decay * weights[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope ** 2
            weights[i] = weights[i] + rate * mean[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    return Model(feature, *weights)


@lru_cache(maxsize=1)
def default_model() -> Model:
    return fit(NOTES)


def added_spans(text: str, document: Marks, single: np.ndarray) -> list[Span]:
    """Spans of words that the model is sure of and no pattern has found; words side by side of one kind are one span."""
    kinds = np.where(np.exp(single.max(1)) >= SURE, single.argmax(1), 0) - 1
    joined = {b for _, b in document.beside}
    found: list[Span] = []
    for i, ((start, end), kind) in enumerate(zip(document.spans, kinds.tolist())):
        if kind < 0 or document.known[i] >= 0:
            continue
        if i in joined and kinds[i - 1] == kind and document.known[i - 1] < 0:
            found[-1] = (found[-1][0], kind, end)
        else:
            found.append((start, kind, end))
    trimmed = []
    for start, kind, end in found:
        word = text[start:end]
        start, end = end - len(word.lstrip(_EDGE + "=")), start + len(word.rstrip(_EDGE + "="))
        trimmed.append((start, kind, end))
    return trimmed


def _added(held: list[tuple[str, Marks, list[Span]]], model: Model) -> Iterator[list[Span]]:
    """What the model adds to each of some documents, given as text, words and pattern spans."""
    single, _ = beliefs(_graph([document for _, document, _ in held], model.feature), model)
    ends = np.cumsum([len(document.spans) for _, document, _ in held], dtype=np.int64)
    for (text, document, _), own in zip(held, np.split(single, ends[:-1])):
        yield added_spans(text, document, own)


def find(some: Iterable[str | None], model: Model) -> Iterator[list[tuple[int, int, int, bool]]]:
    """For each text its spans as (start, kind, end, whether a pattern found it), in order."""
    held: list[tuple[str, Marks, list[Span]]] = []
    words = 0
    ready = lambda: (sorted([(*s, True) for s in base] + [(*s, False) for s in new]) for (_, _, base), new in zip(held, _added(held, model)))
    for text in some:
        text = text if text and _MARKED.search(text) else ""
        base = pattern_spans(text)
        held.append((text, marks(text, base), base))
        words += len(held[-1][1].spans)
        if words >= TOGETHER or len(held) >= TOGETHER:
            yield from ready()
            held, words = [], 0
    if held:
        yield from ready()


def _searched(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(kind=KINDS[k], start=a, end=b, by_pattern=sure) for a, k, b, sure in row] for row in find(texts(batch), model)]
            yield pa.record_batch([batch.column(0), pa.array(spans, _SPANS)], names=["doc_id", "spans"])
    return run


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))


def personal_data(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """Personal data in each row of ``docs`` (doc_id, text): doc_id and spans, by start, then kind in the order of ``KINDS``.

    A span has its kind, start and end in characters (the end is the first one after it), and whether a pattern found it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _searched(model or default_model()), f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document how many of each kind the patterns find, a digest of those, and all spans as kind:start:end."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
