"""Compress vectors to one short code for each of their parts, with codebooks learnt by Lloyd's rounds over cover trees.

A vector is cut into equal consecutive parts, each with a codebook of its own.  Vectors stay where they lie: each block of
them keeps, for every part, a tree whose nodes know a centre, a radius, how many parts lie below and their sum.  A
round takes the codebook down each tree.  Where one entry is nearer than any other by more than the radius allows,
the triangle inequality gives it the whole node, by its sum; entries that are too far are left out below.
Only the parts of the last, still undecided nodes are compared with the entries one by one.  What comes back from all
blocks are sums for each entry, so neither shuffles nor the driver's share grow with the vectors.

Components are whole numbers, ``floor(SCALE * x)``, at most ``LARGEST`` from 0; all distances are exact.  Vectors that are
null or hold null or non-finite components take no part, nor do those not as long as the first one (by vec_id).  Rows
that repeat count each.  With fewer vectors than entries, the codebook has as many entries as vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.session import materialize
from zonewarden.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Components beyond this are taken as this, so that squared distances stay exact in double precision.
LARGEST = 1 << 21
#: Vectors in a block, which has trees of its own.
BLOCK = 4096
#: Nodes of up to this many parts are not split further.
LEAF = 64
#: Each level's nodes have at most this share of the radius above.
SHRINK = 0.6


class Tree(NamedTuple):
    """A cover tree over points, as arrays by node; the points below a node follow one another in ``order``.

    The first of them is its centre.  ``skip`` is the node after all those below: the children of node i start at i + 1.
    """

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    skip: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def _lengths(gaps: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...j,...j->...", gaps, gaps))


def build_tree(points: np.ndarray) -> Tree:
    """The tree of ``points``, whole numbers in double precision."""
    order, nodes = [], []

    def grow(members: np.ndarray, away: np.ndarray) -> None:
        """Add the node of ``members``, which are ``away`` from the first of them, and all nodes below."""
        radius, at, start = away.max(), len(nodes), len(order)
        nodes.append(None)
        if radius == 0 or len(members) <= LEAF:
            order.extend(members.tolist())
        else:
            while len(members):
                near = away <= radius * SHRINK
                grow(members[near], away[near])
                members = members[~near]
                away = _lengths(points[members] - points[members[:1]])
        nodes[at] = (start, len(order), len(nodes), radius)

    if len(points):
        grow(np.arange(len(points)), _lengths(points - points[0]))
    first, last, skip, radius = (np.array(c) for c in zip(*nodes)) if nodes else [np.zeros(0, np.int64)] * 4
    return _with_sums(points, np.array(order, np.int64), first, last, skip, radius)


def _with_sums(points: np.ndarray, order: np.ndarray, first: np.ndarray, last: np.ndarray, skip: np.ndarray, radius: np.ndarray) -> Tree:
    sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points[order], axis=0)])
    return Tree(order, first, last, skip, points[order[first]], radius, sums[last] - sums[first])


def assign(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest of ``entries`` for each of ``points`` (ties: the first), and each entry's sum and number of points."""
    codes = np.zeros(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    node, left = 0, [(len(tree.first), np.arange(len(entries)))]  # entries still possible, and up to which node
    while node < len(tree.first):
        while left[-1][0] <= node:
            left.pop()
        possible = left[-1][1]
        away = _lengths(entries[possible] - tree.centre[node])
        # Entries this much farther than the nearest are farther from every point of the node.
        within = possible[away <= away.min() + 2 * tree.radius[node] * (1 + 1e-9) + 1e-6]
        members = tree.order[tree.first[node]:tree.last[node]]
        if len(within) == 1:
            codes[members] = within[0]
            sums[within[0]] += tree.total[node]
            counts[within[0]] += len(members)
            node = tree.skip[node]
        elif tree.skip[node] > node + 1:
            left.append((tree.skip[node], within))
            node += 1
        else:
            gaps = points[members][:, None] - entries[within]
            nearest = within[np.einsum("ijk,ijk->ij", gaps, gaps).argmin(1)]
            codes[members] = nearest
            np.add.at(sums, nearest, points[members])
            np.add.at(counts, nearest, 1)
            node += 1
    return codes, sums, counts


#: What is stored of a tree; the rest follows from the points.
_STORED = ("order", "first", "last", "skip", "radius")
_TREE = "array<struct<order:array<int>,first:array<int>,last:array<int>,skip:array<int>,radius:array<double>>>"


def _part_bounds(dim: int, parts: int) -> list[tuple[int, int]]:
    """Where each part of a vector starts and ends; equal parts if ``dim`` is a multiple of ``parts``."""
    sizes = [len(a) for a in np.array_split(np.arange(dim), parts)]
    ends = np.cumsum(sizes).tolist()
    return [(end - size, end) for size, end in zip(sizes, ends)]


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST)


def _planted(dim: int, parts: int):
    """Cut vectors into blocks and give each block its trees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.slice(start, BLOCK)
                points = whole_numbers(rows.column("vector").flatten().to_numpy().reshape(-1, dim))
                trees = []
                for a, b in _part_bounds(dim, parts):
                    tree = build_tree(points[:, a:b])
                    trees.append({name: getattr(tree, name) for name in _STORED})
                yield pa.record_batch([
                    pa.array([rows.column("vec_id").to_pylist()], pa.list_(rows.column("vec_id").type)),
                    pa.array([rows.column("label").to_pylist()], pa.list_(rows.column("label").type)),
                    pa.array([points.astype(np.int32).ravel()], pa.list_(pa.int32())), pa.array([trees], _TREE_TYPE)],
                    names=["ids", "labels", "points", "trees"])
    return run


_TREE_TYPE = pa.list_(pa.struct([(name, pa.list_(pa.float64() if name == "radius" else pa.int32())) for name in _STORED]))


def _assigned(batches: Iterator[pa.RecordBatch], dim: int, codebooks: list[np.ndarray]):
    """For each block: its record, its points, and for each part what :func:`assign` returns."""
    for batch in batches:
        for i in range(len(batch)):
            points = batch.column("points")[i].values.to_numpy().reshape(-1, dim).astype(np.float64)
            found = []
            for (a, b), entries, tree in zip(_part_bounds(dim, len(codebooks)), codebooks, batch.column("trees")[i]):
                own = points[:, a:b]
                found.append(assign(_with_sums(own, *(tree[name].values.to_numpy() for name in _STORED)), own, entries))
            yield batch.slice(i, 1), points, found


def _summed(dim: int, codebooks: list[np.ndarray]):
    """One task's sums and counts of each part's entries, a row for each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(c.shape, np.int64) for c in codebooks]
        counts = [np.zeros(len(c), np.int64) for c in codebooks]
        for _, _, found in _assigned(batches, dim, codebooks):
            for part, (_, total, n) in enumerate(found):
                sums[part] += total.astype(np.int64)
                counts[part] += n
        for part, (total, n) in enumerate(zip(sums, counts)):
            entry, at = np.nonzero(np.broadcast_to(n[:, None] > 0, total.shape))
            yield pa.record_batch([pa.array(np.full(len(entry), part, np.int32)), pa.array(entry.astype(np.int32)), pa.array(at.astype(np.int32)),
                                   pa.array(total[entry, at]), pa.array(n[entry])], names=["part", "entry", "at", "total", "n"])
    return run


def _coded(dim: int, codebooks: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, points, found in _assigned(batches, dim, codebooks):
            codes = np.column_stack([codes for codes, _, _ in found]).astype(np.uint8)
            nearest = np.concatenate([entries[codes] for entries, (codes, _, _) in zip(codebooks, found)], axis=1)
            error = ((points - nearest) ** 2).sum(1).astype(np.int64)
            yield pa.record_batch([block.column("ids")[0].values, block.column("labels")[0].values,
                                   pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], names=["vec_id", "label", "code", "error"])
    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebook of each part (entry by component).

    The codebooks start as the parts of the first ``entries`` vectors by vec_id.  Each round gives every part its nearest
    entry and moves the entries to the mean of their parts, rounded down; an entry without parts stays.  Returned are
    vec_id, label, code (two hexadecimal digits for each part) and error, the squared distance to the entries.
    ``entries`` may be 256 at most.
    """
    kept = vectors.where(_usable(F.col("embedding"))).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    dim = len(first[0].vector) if first else 0
    same = [r.vector for r in first if len(r.vector) == dim]
    start = whole_numbers(np.array(same, np.float64).reshape(len(same), dim))
    codebooks = [start[:, a:b].copy() for a, b in _part_bounds(dim, parts)]
    kinds = [vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    blocks = materialize(kept.where(F.size("vector") == dim).mapInArrow(
        _planted(dim, parts), f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, points array<int>, trees {_TREE}"))
    for _ in range(rounds):
        sums = blocks.mapInArrow(_summed(dim, codebooks), "part int, entry int, at int, total long, n long")
        for r in sums.groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            codebooks[r.part][r.entry, r["at"]] = r.total // r.n
    return blocks.mapInArrow(_coded(dim, codebooks), f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings: vec_id, code, error, label_error (of all with the same label) and a digest of the codebooks."""
    codes, codebooks = compress(read_table(spark, tables_dir, "embeddings"))
    codes = materialize(codes)
    numbers = ",".join(str(int(x)) for book in codebooks for x in book.ravel())
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
