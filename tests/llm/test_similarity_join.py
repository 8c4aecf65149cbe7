"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

import random
import re

import pytest

from zonewarden.llm import similarity_join as sj
from zonewarden.llm.components import connected


def _set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _expected(rows):
    sets, of = [_set(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and of[i] != of[j]:
                old, new = of[i], of[j]
                of = [new if x == old else x for x in of]
    least = {}
    for (doc, _), g in zip(rows, of):
        least[g] = min(doc, least.get(g, doc))
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, of))


@pytest.fixture(scope="module")
def rows():
    """Chains of edited copies at and around the threshold, exact copies, and texts of a few words."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") + str(rng.randrange(30))
    texts, common = [], " ".join(word() for _ in range(30))
    for _ in range(12):
        w = [word() for _ in range(rng.randrange(8, 120))]
        for _ in range(rng.randrange(1, 12)):
            texts.append((common + " " if rng.random() < 0.5 else "") + " ".join(w))
            w = w[:]
            for _ in range(rng.randrange(0, 3)):
                w[rng.randrange(len(w))] = word().upper()
    texts += texts[:5] + ["a b", "A  b", "a b c", None, "", " ", "x" * 200_000, "one " * 50, "one " * 90]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("block", [2000, 7])
def test_groups_match_all_pairs(spark, rows, block):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sj.similar_documents(docs, block=block).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _expected(rows)


def test_stage_and_odd_tables(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(3, text, "x"), (1, text + " z", "y"), (1, text + " z", "y"), (5, None, None),
                                  (None, text, "n"), (7, "", "e")], "doc_id long, text string, class string")
    kept = sj.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 5, 7]
    assert sj.one_of_each(docs.limit(0)).count() == 0
    same_id = spark.createDataFrame([(1, text), (1, "other words than those"), (2, text + " z")], "doc_id long, text string")
    assert {r.component_id for r in sj.similar_documents(same_id).collect()} == {1}
    assert {r.text for r in sj.one_of_each(same_id).collect()} == {text, "other words than those"}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99)], "a long, b long")
    got = {r.member: r.component for r in connected(links).collect()}
    assert got == {i: 0 for i in range(61)} | {99: 99, 100: 99}
