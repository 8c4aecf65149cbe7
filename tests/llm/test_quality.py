"""The compression classifier on made-up good and bad texts: held-out accuracy and odd tables."""

import random

from pyspark.sql import functions as F

from zonewarden.llm import quality


def _texts(n, seed):
    """Made-up sentences; bad ones shout or repeat one word."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ke", "lo", "mi", "ru", "ta"]) for _ in range(rng.randrange(1, 4)))
    good = [" ".join(word() for _ in range(rng.randrange(5, 200))) + "." for _ in range(n)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) if i % 2 else " ".join([word()] * 80) for i, t in enumerate(good)]
    return good, bad


def test_held_out_accuracy():
    model = quality.fit(*_texts(150, 1))
    good, bad = _texts(100, 2)
    right = (model.score(good) >= quality.THRESHOLD).sum() + (model.score(bad) < quality.THRESHOLD).sum()
    assert right >= 0.95 * 200


def test_stage_keeps_columns_and_handles_odd_rows(spark):
    good, bad = _texts(60, 3)
    rows = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(good, bad) for x in pair)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, None), (5000, "", "x"), (5000, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1 - b) for i, t, b in rows] + [(None, 1), (3, None), (4, 1)],
                                   "doc_id long, quality int")
    model = quality.fit_on_labels(docs, labels)
    kept = quality.without_bad(docs, model)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & {i for i, _, b in rows if not b}) >= 57 and len(ids & {i for i, _, b in rows if b}) <= 3
    assert quality.fit_on_labels(docs, labels.limit(0)).score(["a", None, ""]).tolist() == [0.5] * 3
    assert quality.without_bad(docs.limit(0), model).count() == 0


def test_the_fit_sees_all_parts_of_long_texts(spark):
    text = "".join(f"{i:07d} " for i in range(20_000))
    (whole, pieces), = spark.createDataFrame([("short", text)], "a string, b string").select(quality._sampled(F.col("a")), quality._sampled(F.col("b"))).collect()
    assert whole == "short" and len(pieces) == quality.SAMPLE_CHARS
    assert pieces.startswith(text[:100]) and pieces.endswith(text[-100:]) and text[80_000:80_050] in pieces
    built = quality._dictionary([b"short", text.encode()] * 200)
    assert quality.DICTIONARY_BYTES <= len(built) <= quality.DICTIONARY_BYTES + 200 and built.startswith(b"short\n0000000 ")
    assert {int(w) // 2000 for w in built.split() if len(w) == 7} == set(range(10))
