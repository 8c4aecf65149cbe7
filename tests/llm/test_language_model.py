"""Token-count scores against a direct sum, and what the model gains on texts it was not trained on."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from zonewarden.llm import language_model as lm


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two vocabularies, so that a token says which tokens follow."""
    rng = random.Random(1)
    vocabularies = [[f"{c}{i % 7}{i}{end}" for i in range(40)] for c, end in (("q", "xyz"), ("m", "uvw"))]
    return [(i, " ".join(rng.choice(vocabularies[i % 2]).title() for _ in range(rng.randrange(20, 400)))) for i in range(200)]


def test_scores(spark, rows):
    rows = rows + [(900, None), (901, ""), (902, "never met before"), (903, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    train = {i for i, _ in rows if i % 4}
    got = {r.doc_id: r for r in lm.text_scores(docs, docs.where("doc_id % 4 <> 0")).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in rows}
    counts = Counter(t for i in train for t in tokens[i])
    total = sum(counts.values())
    for i, own in tokens.items():
        expected = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert got[i].base_score == pytest.approx(expected, rel=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
    held_out = [got[i] for i in range(0, 200, 4)]
    assert sum(r.score - r.base_score for r in held_out) > 0.1 * sum(r.n_tokens for r in held_out)


@pytest.mark.parametrize("held", [lm.HELD_COUNTS, 350])
def test_context_tells_words_of_a_unit_apart(spark, monkeypatch, held):
    """Made-up words with one ending and like counts, each of which follows one of two others."""
    monkeypatch.setattr(lm, "HELD_COUNTS", held)
    pairs = [("left" if i % 2 else "right", f"w{i}ing") for i in range(1000)]
    random.Random(5).shuffle(pairs)
    frequent = [(a, b) for a, b in pairs if int(b[1:-3]) < 400]  # these take the units of single tokens
    training = spark.createDataFrame([(" ".join(f"{a} {b}" for a, b in pairs * 12 + frequent * 6),)] * 2, "text string")
    docs = [(i, f"{a} w{i}ing") for i in range(600, 700) for a in ("left", "right")]
    got = lm.text_scores(spark.createDataFrame([(2 * i + t.startswith("left"), t) for i, t in docs], "doc_id long, text string"), training)
    score = {r.doc_id: r.score - r.base_score for r in got.collect()}
    gains = [(score[2 * i + 1] - score[2 * i]) * (1 if i % 2 else -1) for i in range(600, 700)]
    assert min(gains) > 0.1


def test_probabilities_sum_to_one():
    tables, total = lm.LogBilinear(np.arange(1.0, lm.UNITS + 1)).normalised()
    logs = tables[0][3] + tables[1][5] - total[3, 5]
    assert (10.0 ** logs).sum() == pytest.approx(1, abs=1e-4)


def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows[:3], "doc_id long, text string")
    got = lm.text_scores(docs, docs.limit(0)).collect()
    assert len(got) == 3 and all(r.train_tokens == 0 and math.isfinite(r.score) for r in got)
    assert lm.text_scores(docs.limit(0), docs).count() == 0
