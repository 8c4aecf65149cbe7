"""Token ids and counts against the tokenizers library, on made-up texts full of edge cases."""

import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonewarden.llm import token_counts as tc
from zonewarden.llm import word_bpe as wb

PIECES = ["a", "b c", "the", "ing", "  ", "\n", "\n x", "'s", "'LL", "é", "É", "é", " ß", "12", "<|endoftext|>",
          "<|startoftext|>", "<|endo", "!!", "\t", "　", "日本", "🙂", " 🙂", "İ", "Σ", "Σ ", " word", "er ", "</w>", "\x1c", "²"]


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 200))) for _ in range(200)]
    return texts + [None, "", " ", texts[0], "q" * 30_000 + " " + "ab" * 9000]


def _library(name):
    return Tokenizer.from_file(tc.vocabulary_path(name))


def test_word_bpe_matches_library(spark, made_up):
    library, rows = _library(wb.VOCABULARY), list(enumerate(made_up))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1))
    got = {r.doc_id: r for r in wb.encoded(docs.repartition(3), tc.vocabulary_path(wb.VOCABULARY)).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == struct.pack(f"<{len(ids)}I", *ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_counts_match_library(spark, made_up):
    library, rows = _library(tc.VOCABULARY), list(enumerate(made_up))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", tc.token_count(F.col("text"), tc.vocabulary_path(tc.VOCABULARY)).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


def test_chunks_splice_to_the_whole(made_up):
    encoding, rng = tc.load(tc.vocabulary_path(tc.VOCABULARY)), random.Random(4)
    for text in made_up[:-1]:
        whole = tc.count_tokens(encoding, text)
        assert tc.count_tokens(encoding, text, chunk=rng.choice([30, 60, 200]), overlap=rng.choice([2, 5, 20])) == whole


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert wb.encoded(none, os.environ["TOKENIZER_DIR"] + "/" + wb.VOCABULARY).count() == 0
