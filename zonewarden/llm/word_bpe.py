"""Encode texts with a word-level BPE vocabulary, and decode them again.

Each partition encodes every distinct word once.  The words form a trie, and
walking it depth first carries one state a prefix: the last token of the
prefix's encoding.  A prefix's last token is the one vocabulary entry that
ends there and stays apart from the last token of what precedes it, so a
word's encoding is read back from the states along its path, and words that
start alike share the states of their common prefix.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.llm.token_counts import byte_characters, vocabulary_path
from zonewarden.llm.words import texts
from zonewarden.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words whose encodings a partition remembers at most; then it starts afresh.
REMEMBERED_WORDS = 500_000


class WordEncoder:
    """The vocabulary file's splitting rule, merges and ids."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.longest = max(map(len, self.ids))
        self.characters = {b: c for c, b in byte_characters().items()}
        self.known: dict[str, tuple[bytes, str]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.grown: dict[str, tuple[list, list] | None] = {}

    def _symbols(self, token: str) -> list[str]:
        ends = token.endswith(self.end) and len(token) > len(self.end)
        plain = list(token.removesuffix(self.end)) if ends else list(token)
        return [*plain[:-1], plain[-1] + self.end] if ends else plain

    def _edges(self, token: str) -> tuple[list, list] | None:
        """How a token's outermost symbols grow while its merges apply, the earliest learnt first.

        Two lists, for its left and its right end, of (symbol, rank of the merge that takes it up); None if the merges
        do not yield the token.
        """
        if token not in self.grown:
            symbols, left, right, never = self._symbols(token), [], [], len(self.ranks)
            while len(symbols) > 1:
                rank, i = min((self.ranks.get(pair, never), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
                if rank == never:
                    break
                if i == 0:
                    left.append((symbols[0], rank))
                if i == len(symbols) - 2:
                    right.append((symbols[-1], rank))
                symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            ends = [(token, never)]
            self.grown[token] = (left + ends, right + ends) if len(symbols) == 1 else None
        return self.grown[token]

    def _stays(self, before: str, token: str) -> bool:
        """Whether ``token`` comes out whole, right after ``before`` (empty at a word's start).

        It does unless some merge joins the two ends that meet while both are still there; of equal merges the
        leftmost applies first.
        """
        pair = (before, token)
        known = self.apart.get(pair)
        if known is None:
            known = (own := self._edges(token)) is not None
            if known and before:
                ranks, never = self.ranks, len(self.ranks)
                for x, x_gone in self._edges(before)[1]:
                    for y, y_gone in own[0]:
                        rank = ranks.get((x, y), never)
                        if rank < x_gone and rank <= y_gone and rank != never:
                            known = False
            self.apart[pair] = known
        return known

    def _last_token(self, word: str, stop: int, last: list[str], ending: str) -> str:
        """The last token of ``word[:stop]`` plus ``ending``, from the last tokens of the shorter prefixes."""
        for start in range(max(0, stop - self.longest), stop):
            token = word[start:stop] + ending
            if token in self.ids and self._stays(last[start], token):
                return token
        raise ValueError(f"no token ends {word[:stop]!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word (in the vocabulary's byte characters) with its tokens.

        In sorted order the words come as a depth-first walk of their trie meets them: ``last`` is the path of the
        current word, and only what lies beyond the prefix shared with the previous word is computed.
        """
        last, previous = [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            while len(last) < len(word):
                last.append(self._last_token(word, len(last), last, ""))
            tokens, stop = [self._last_token(word, len(word), last, self.end)], len(word)
            while (stop := stop - (len(tokens[-1]) - (len(self.end) if len(tokens) == 1 else 0))) > 0:
                tokens.append(last[stop])
            yield word, tokens[::-1]
            previous = word[:len(last) - 1]

    def pieces(self, text: str | None) -> list[str]:
        """Words and special tokens of a text: composed, lower-cased, without white space."""
        out = []
        for i, part in enumerate(self.split_special.split(text or "")):
            if i % 2:
                out.append(part)
            elif part:
                part = part if unicodedata.is_normalized("NFC", part) else unicodedata.normalize("NFC", part)
                out += self.split.findall(part.replace("Σ", "σ").lower())
        return out

    def learn(self, words: set[str]) -> None:
        """Remember ids and tokens of words that were not met before."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.apart.clear()
        for token, i in self.special.items():
            self.known[token] = (struct.pack("<I", i), token)
        new = {"".join(map(self.characters.__getitem__, w.encode("utf-8", "surrogatepass"))): w
               for w in words if w not in self.known}
        for word, tokens in self.encode_words(new):
            self.known[new[word]] = (struct.pack(f"<{len(tokens)}I", *[self.ids[t] for t in tokens]), " ".join(tokens))

    def encode(self, batch: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids as little-endian unsigned 32-bit integers, and the text decoded from them."""
        pieces = [self.pieces(text) for text in batch]
        self.learn(set().union(*pieces))
        for words in pieces:
            found = [self.known[w] for w in words]
            yield b"".join([f[0] for f in found]), " ".join([f[1] for f in found])


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    return WordEncoder(path)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """Every row of ``docs`` as doc_id, ids (binary: little-endian unsigned 32-bit integers) and decoded text.

    ``path`` is a vocabulary file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(path)
        for batch in batches:
            for start in range(0, len(batch), 500):  # results are several times as large as the texts
                part = batch.slice(start, 500)
                ids, decoded = zip(*encoder.encode(texts(part)))
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                      names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    rows = encoded(read_table(spark, tables_dir, "documents"), vocabulary or vocabulary_path(VOCABULARY))
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
