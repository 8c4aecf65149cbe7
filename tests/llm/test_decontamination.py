"""Shared passages against a brute-force comparison of every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from zonewarden.llm import decontamination as dc


def _words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(docs, items, span=10):
    windows = {}
    for item, text in items:
        w = _words(text)
        n = min(span, len(w))
        for i in range(len(w) - n + 1) if w else ():
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = _words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if (got := windows.get(tuple(w[i:i + n]))):
                    hit |= set(range(i, i + n))
                    found |= got
        out[doc] = (len(w), len(hit), sorted(found))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few distinct words, so that partial and repeated matches are common."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "Ce", "dé", "e-f", "G.", "7"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 7, 9, 10, 11, 25]))) for i in range(12)] + [(12, None), (13, ""), (14, "...")]
    items += [(15, items[0][1])]
    docs = [(i, text(rng.randrange(0, 300))) for i in range(60)]
    docs += [(100 + i, text(40) + " " + items[i][1].upper() + " " + text(5)) for i in range(12)]
    docs += [(200, None), (201, ""), (202, " - "), (203, "word" * 50_000 + " " + items[5][1])]
    return docs, items


def test_passages_match_brute_force(spark, rows):
    docs, items = rows
    got = dc.shared_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string"))
    got = got.withColumn("n_hit", dc.covered_words(F.col("passages"))).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in got} == _expected(docs, items)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "x " * 30, "a"), (1, "x " * 30, "a"), (None, None, None)],
                                 "doc_id long, text string, gram string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.shared_passages(docs, none).count() == 2
    assert dc.without_contaminated(docs, none).count() == 3
    item = spark.createDataFrame([(1, "x " * 12)], "item_id long, text string")
    left = dc.without_contaminated(docs, item)
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [None]
    assert dc.shared_passages(docs.limit(0), item).count() == 0
