"""Nearest vectors against brute force, on made-up vectors with copies, ties and unusable rows."""

import numpy as np
from pyspark.sql import functions as F

from zonewarden.llm import nearest as nn

SCHEMA = "vec_id long, embedding array<float>, score int"


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nn, "INDEX_BLOCK", 100)
    monkeypatch.setattr(nn, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(1)
    v = rng.standard_normal((400, 24)).astype(np.float32)
    v[100:220] = v[100]  # one vector that many rows repeat
    v[300:330] = v[:30] + rng.standard_normal((30, 24)) * 0.2
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)]
    odd = [(500, None, 1), (510, [0.0] * 24, 1), (520, [float("nan")] + [1.0] * 23, 1), (530, [None] + [1.0] * 23, 1),
           (540, [float("inf")] + [1.0] * 23, 1), (None, [1.0] * 24, 1), rows[7], (550, [1.0, 2.0], 1)]
    got = nn.nearest(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    wide = v.astype(float) / np.linalg.norm(v.astype(float), axis=1)[:, None]
    found = {q: [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in got}}
    assert set(found) == set(range(0, 400, 10))
    for q, near in found.items():
        cosine = np.round(wide @ wide[q], 12)
        cosine[q] = -9
        assert [i for i, _ in near] == np.lexsort((np.arange(400), -cosine))[:5].tolist()
        np.testing.assert_allclose([s for _, s in near], cosine[[i for i, _ in near]], atol=1e-9)


def test_few_rows(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nn.nearest(docs, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nn.nearest(docs.limit(0), F.lit(True)).count() == 0
