"""Periodic runs against a search of every period, on made-up texts of few different words."""

import hashlib
import random

import numpy as np

from zonewarden.llm import periodic_runs as pr


def _all_runs(t, least):
    n, out = len(t), []
    for p in range(1, n // 2 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and t[j] == t[j + p]:
                j += 1
            long = j - i + p
            shorter = any(all(t[k] == t[k + q] for k in range(i, i + long - q)) for q in range(1, p))
            if long >= max(least, 2 * p) and j > i and not shorter:
                out.append((i, long, p))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def _longest_lyndon(t, i):
    j = i + 1
    while j < len(t) and t[j:] > t[i:]:
        j += 1
    return j - i


def test_lyndon_lengths_and_runs_match_plain_searches():
    rng = random.Random(3)
    for _ in range(400):
        t = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(1, 45))]
        assert pr.lyndon_lengths(np.array(t)).tolist() == [_longest_lyndon(t, i) for i in range(len(t))]
        for least in (1, 5, 12):
            found = pr.word_runs([b"%d" % x for x in t], least)
            assert [tuple(r) for r in found.tolist()] == _all_runs(t, least)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_summary_of_documents(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("aé") for _ in range(60)) for _ in range(20)]
    texts += ["x " * 5000, "one two three", "Odd space " * 9, "", None, " \n\t", "x " * 5000]
    rows = [(i, 7, t) for i, t in enumerate(texts)] + [(0, 7, texts[0]), (None, 7, "y " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, runs int, text string").repartition(3)
    got = sorted(map(tuple, pr.run_summary(pr.periodic_runs(docs)).collect()), key=str)
    expected = []
    for doc_id, _, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        found = _all_runs(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for s, n, p in found for k in range(s + p, s + n)}
        start, length, period = max(found, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        expected.append((doc_id, len(found), start, length, period, length and 1000 * length // period,
                         _sha("".join("%d,%d,%d\n" % r for r in found)), _sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert got == sorted(expected, key=str)
    assert pr.periodic_runs(docs.limit(0)).count() == 0
