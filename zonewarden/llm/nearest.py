"""Nearest vectors by cosine, from randomly rotated one-bit codes.

Each unit vector is rotated at random and keeps one sign bit a dimension, plus
its inner product with the vector those signs stand for.  Bits and that scalar
estimate the cosine with any query, within a bound that holds with very high
probability.  The k vectors of the best estimates are compared exactly, in double
precision, and then only those whose upper bound reaches the least of these k.

Equal vectors are searched as one, so a vector that very many rows repeat costs
one comparison; of its rows only the first few can ever be among the nearest.
Index and queries meet in blocks of bounded size.  Null vectors, zero vectors
and vectors with null or non-finite components take no part; vectors of
different lengths never meet.  A vec_id that repeats with the same vector
counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewarden.session import materialize
from zonewarden.sources.tables import read_table

NEAREST = 5
#: Width of the error bound in standard deviations of the estimate.
BOUND = 3.5
#: Vectors in a block of the index, and of the queries.
INDEX_BLOCK, QUERY_BLOCK = 4096, 1024

_CODED = "id long, dim int, code binary, scale double, vector array<float>"


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """The random rotation that all vectors of one length share."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(1, keepdims=True)  # so that no square leaves the range
    return wide / np.sqrt((wide * wide).sum(1, keepdims=True))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of rotated unit vectors, and each one's inner product with the vector its bits stand for."""
    turned = _unit(vectors) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def search(queries: np.ndarray, codes: np.ndarray, scale: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` nearest for each query as (query index, vector index, cosine); ties go to the smaller id."""
    dim, unit, own = queries.shape[1], _unit(queries), _unit(vectors)
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    estimate = (unit @ rotation(dim)).astype(np.float32) @ signs.T / (np.sqrt(dim) * scale)
    error = BOUND * np.sqrt(np.maximum(0, 1 - scale ** 2) / max(1, dim - 1)) / scale + 1e-5
    k = min(k, len(ids))
    # The k likeliest are compared first; only what may beat the least of them is worth comparing too.
    likely = np.argpartition(-estimate, k - 1, axis=1)[:, :k]
    reached = np.einsum("ij,ikj->ik", unit, own[likely]).min(1)
    np.put_along_axis(estimate, likely, np.float32(np.inf), axis=1)
    q, v = np.nonzero(estimate + error >= reached[:, None])
    cosine = np.concatenate([np.einsum("ij,ij->i", unit[q[i:i + 65536]], own[v[i:i + 65536]])
                             for i in range(0, len(q), 65536)])
    order = np.lexsort((ids[v], -cosine, q))
    q, v, cosine = q[order], v[order], cosine[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], v[best], cosine[best]


def _matrix(lists: pa.Array, dim: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims):
            part = batch.filter(pa.array(dims == dim))
            codes, scale = encode(_matrix(part.column("vector"), int(dim)))
            yield pa.record_batch([part.column("id"), part.column("dim"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                   pa.array(scale), part.column("vector")], names=["id", "dim", "code", "scale", "vector"])


def _searched(k: int):
    """For every pair of a query block and an index block, the nearest of the one in the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                dim = batch.column("dim")[i].as_py()
                asked, held = batch.column("asked")[i].values, batch.column("held")[i].values
                codes = np.frombuffer(b"".join(held.field("code").to_pylist()), np.uint8).reshape(len(held), -1)
                ids, asking = held.field("id").to_numpy(), asked.field("id").to_numpy()
                q, v, cosine = search(_matrix(asked.field("vector"), dim), codes, held.field("scale").to_numpy(),
                                      _matrix(held.field("vector"), dim), ids, k)
                yield pa.record_batch([pa.array(asking[q]), pa.array(ids[v]), pa.array(cosine)],
                                      names=["asking", "found", "score"])
    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest to each row that ``is_query`` picks, itself aside.

    Returns query_id, rank from 1, vec_id and score (cosine); fewer rows where there are fewer candidates.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"),
                    is_query.alias("asks")).dropDuplicates(["vec_id", "vector"]))
    # One more than k of each distinct vector's rows, as a query is no answer to itself.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (rows.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector")
                .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                .select(F.col("ids")[0].alias("id"), "ids", "vector", F.size("vector").alias("dim")))
    distinct = materialize(distinct)
    queries = materialize(rows.where("asks").join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "id", "dim"))

    asking = distinct.join(queries.select("id").distinct(), "id", "left_semi")
    n_held, n_asked = distinct.count() // INDEX_BLOCK + 1, asking.count() // QUERY_BLOCK + 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = (asking.groupBy("dim", part(n_asked).alias("part")).agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
             .withColumn("block", each(n_held)))
    held = (distinct.select("id", "dim", "vector").mapInArrow(_coded, _CODED).groupBy("dim", part(n_held).alias("block"))
            .agg(F.collect_list(F.struct("id", "code", "scale", "vector")).alias("held")).withColumn("part", each(n_asked)))
    # A pair of blocks is little data but much work, so the number of tasks is fixed rather than chosen by size.
    pair, tasks = ["dim", "part", "block"], int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held, asked = held.repartition(tasks, *pair), asked.repartition(tasks, *pair)
    found = held.join(asked, pair).select("dim", "asked", "held").mapInArrow(
        _searched(k + 1), "asking long, found long, score double")
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "found")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)

    answers = (found.join(distinct.select(F.col("id").alias("found"), F.explode("ids").alias("vec_id")), "found")
               .join(queries.select("query_id", F.col("id").alias("asking")), "asking").where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
