"""Vector codes against plain Lloyd rounds over all pairs, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from zonewarden.llm import vector_codes as vc

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def _plain(rows, parts, entries, rounds):
    """code and error by vec_id, and all codebooks, by comparing every part with every entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, _, v, _ in rows}
    width = len(next(iter(whole.values()))) // parts
    books, codes, errors = [], dict.fromkeys(whole, ""), dict.fromkeys(whole, 0)
    for p in range(parts):
        own = {i: v[p * width:(p + 1) * width] for i, v in whole.items()}
        book = [list(own[i]) for i in sorted(own)[:entries]]
        for last in [False] * rounds + [True]:
            nearest = {i: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book)) for i, v in own.items()}
            for k in range(len(book)) if not last else ():
                mine = [own[i] for i, (_, j) in nearest.items() if j == k]
                if mine:
                    book[k] = [sum(c) // len(mine) for c in zip(*mine)]
        for i, (error, k) in nearest.items():
            codes[i] += "%02x" % k
            errors[i] += error
        books.append(book)
    return codes, errors, books


def _vectors(n, dim, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(dim)] for _ in range(9)]
    return [(i * 3, i % 4 or None, [float(np.float32(rng.gauss(c, rng.choice([0, 0.02, 0.2])))) for c in rng.choice(centres)], "x")
            for i in range(n)]


@pytest.mark.parametrize("parts,entries,n", [(4, 8, 700), (2, 64, 900), (8, 5, 3)])
def test_codes_match_plain_rounds(spark, monkeypatch, parts, entries, n):
    monkeypatch.setattr(vc, "BLOCK", 100)
    rows = _vectors(n, 16, parts)
    odd = [(1, 1, None, "x"), (2, 1, [0.5] * 15 + [None], "x"), (4, None, [math.nan] * 16, "x"), (5, 2, [math.inf] * 16, "x"), (7, 2, [], "x")]
    got, books = vc.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), parts, entries)
    codes, errors, expected = _plain(rows, parts, entries, vc.ROUNDS)
    assert [b.tolist() for b in books] == expected
    assert {(r.vec_id, r.label, r.code, r.error) for r in got.collect()} == {(i, l, codes[i], errors[i]) for i, l, _, _ in rows}


def test_a_tree_spares_comparisons():
    points = vc.whole_numbers(np.array([v for _, _, v, _ in _vectors(4000, 4, 1)]))
    tree = vc.build_tree(points)
    assert sorted(tree.order.tolist()) == list(range(4000))
    gaps = points[tree.order] - np.repeat(tree.centre[:1], 4000, axis=0)
    assert np.isclose(np.sqrt((gaps ** 2).sum(1)).max(), tree.radius[0])
    far = np.vstack([np.full(4, 1e5), points.mean(0).round()])
    codes, sums, counts = vc.assign(tree, np.full_like(points, np.nan), far)  # the points themselves are never looked at
    assert set(codes) == {1} and counts.tolist() == [0, 4000] and sums[1].tolist() == points.sum(0).tolist()


def test_summary_columns(spark, tmp_path):
    rows = _vectors(90, 32, 2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, books = _plain(rows, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    by_label = {}
    for i, label, _, _ in rows:
        by_label[label] = by_label.get(label, 0) + errors[i]
    assert {tuple(r) for r in vc.embedding_codes(spark, str(tmp_path)).collect()} == {
        (i, codes[i], errors[i], by_label[label], digest) for i, label, _, _ in rows}


def test_no_vectors(spark):
    codes, books = vc.compress(spark.createDataFrame([(1, 1, None, "x")], SCHEMA))
    assert codes.count() == 0 and all(b.size == 0 for b in books)
