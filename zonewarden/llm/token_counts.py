"""Count the byte-level BPE tokens of whole documents, however long.

A long document is encoded in overlapping chunks, so memory and the time of
one call stay bounded.  Two neighbouring chunks are spliced at a place in
their overlap where both start a token of a space and something after it: the
vocabulary's split rule starts a new word there whatever stands before, so
tokens to the left come out as in the whole text, and so do those to the
right.  Where an overlap has no such place, it is widened.

Null texts count as empty.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Characters of a chunk, and of the first overlap tried between two.
CHUNK, OVERLAP = 50_000, 200
#: A document of more tokens than this is over the limit.
TOKEN_LIMIT = 1024
#: How byte-level vocabularies of this family split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary file, whose ids are in the order of its merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = byte_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _word_starts(encoding: tiktoken.Encoding, text: str, start: int, stop: int) -> tuple[list[int], dict[int, int]]:
    """Tokens of ``text[start:stop]``, and where in the text those of a space and more start: place to index."""
    tokens = encoding.encode(text[start:stop], allowed_special="all")
    starts, at = {}, start
    for i, token in enumerate(tokens):
        data = encoding.decode_single_token_bytes(token)
        if len(data) > 1 and data[0] == 0x20 and not text[at + 1].isspace():
            starts[at] = i
        at += sum(b & 0xC0 != 0x80 for b in data)
    return tokens, starts


def count_tokens(encoding: tiktoken.Encoding, text: str | None, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of the whole text, from chunks of about ``chunk`` characters."""
    text = text or ""
    if len(text) <= chunk:
        return len(encoding.encode(text, allowed_special="all"))
    total, start, stop = 0, 0, chunk
    tokens, starts = _word_starts(encoding, text, start, stop)
    first = 0  # of this chunk's tokens, the first that is not counted yet
    while stop < len(text):
        width = overlap
        while True:
            begin, end = max(start, stop - width), min(len(text), stop - width + max(chunk, 2 * width))
            after, after_starts = _word_starts(encoding, text, begin, end)
            common = [p for p in starts.keys() & after_starts.keys() if p > begin and starts[p] >= first]
            if common or begin == start:
                break
            width *= 2
        if common:  # else the new chunk starts where this one did and holds all of it
            place = max(common)
            total += starts[place] - first
            first = after_starts[place]
        tokens, starts, start, stop = after, after_starts, begin, end
    return total + len(tokens) - first


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of a text column under the vocabulary file at ``path``, which every executor can read."""
    @F.pandas_udf("long")
    def count(values: pd.Series) -> pd.Series:
        encoding = load(path)
        return pd.Series([count_tokens(encoding, t) for t in values], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    docs = read_table(spark, tables_dir, "documents")
    n_tokens = token_count(F.col("text"), vocabulary or vocabulary_path(VOCABULARY))
    return (docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                        n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
