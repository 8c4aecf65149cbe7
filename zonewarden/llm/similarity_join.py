"""Link documents whose sets of word n-grams overlap, through prefix trees.

A document's set holds its distinct runs of five words.  Sets are ordered alike
everywhere, n-grams that very many documents share last.  Two sets as similar
as asked must then have an n-gram in common among their first few, and many
among their first half, so only documents that share such n-grams (candidates)
are compared.

All candidates that share such an n-gram meet around the first of them, in a
block.  A block stores its sets in a prefix tree and walks it once, carrying the overlap of the path so
far with every other set; sets that begin alike share that work, and a branch
is left as soon as what remains of it is too short to reach the threshold with
anything not linked already.

Documents with equal sets count as one (a class) until the end, so large groups
of copies cost one comparison.  Only links that join something new leave a
block, never all pairs.  Words are lower-cased (A-Z) runs between ASCII white
space; with fewer than five, the whole sequence is one n-gram.  Null texts and
texts without words have no n-grams and no links.  Rows that repeat a doc_id
are documents of their own, which link by their texts; rows without a doc_id
link to equal texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.llm.components import connected
from zonewarden.llm.membership import maybe_in, membership_bits
from zonewarden.llm.words import SPACED, distinct, gram_hashes, mix, texts, word_hashes
from zonewarden.session import materialize
from zonewarden.sources.tables import read_table

WORDS = 5
#: Intersection over union, in hundredths, from which two sets are linked.
PERCENT = 75
#: N-grams in more than this share of the documents come last in the common order, the most frequent at the end.
FREQUENT_SHARE = 1e-4
#: Of those, how many every task is told at most (4 MB); the order may be any, so this decides speed alone.
FREQUENT_GRAMS = 1 << 18
#: Sets compared at once in one block.
BLOCK = 2000


def shingles(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words."""
    words = word_hashes(text, SPACED)
    return distinct(gram_hashes(words, min(n, len(words)))) if len(words) else words


def _class_key(grams: np.ndarray) -> int:
    """A 64-bit name for a set, equal for equal sets."""
    total = grams.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))
    return int(mix(total).view(np.int64)[0])


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, size, class) of each document, and (n-gram, count) rows of those frequent in the batch."""
    for batch in batches:
        sets = [shingles(t) for t in texts(batch)]
        yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                               pa.array([_class_key(s) if len(s) else None for s in sets], pa.int64()),
                               pa.nulls(len(sets), pa.int64())], names=["doc_id", "size", "class", "gram"])
        grams, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= max(3, len(sets) * FREQUENT_SHARE / 2)
        yield pa.record_batch([pa.nulls(often.sum(), pa.int64()), pa.array(counts[often], pa.int64()),
                               pa.nulls(often.sum(), pa.int64()), pa.array(grams[often].view(np.int64))],
                              names=["doc_id", "size", "class", "gram"])


def _ordered_grams(batch: pa.RecordBatch, frequent: np.ndarray, places: np.ndarray,
                   shared: np.ndarray | None = None) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
    """The first n-grams of each class of a batch in the common order: class -> (n-grams, near, size of the set).

    A set may lack a quarter of its n-grams in one it is linked with.  So both have at least one in common among the
    first quarter and one more (``near``), and about a quarter of the set among the first half.  ``frequent`` are the
    sorted n-grams that come last, ``places`` their order among themselves; ``shared`` are the bits of a filter for
    n-grams that several classes have, and without it all are given.
    """
    found = {}
    for text in texts(batch):
        grams = shingles(text)
        if len(grams) and (key := _class_key(grams)) not in found:
            at = np.searchsorted(frequent[:-1], grams)
            last = frequent[at] == grams
            ordered = grams
            if last.any():
                ordered = np.concatenate([grams[~last], grams[last][np.argsort(places[at[last]])]])
            lacks = len(grams) - (PERCENT * len(grams) + 99) // 100
            first, near = ordered[:2 * lacks + 1], np.arange(2 * lacks + 1) <= lacks
            if shared is not None:
                maybe = maybe_in(shared, first)
                first, near = first[maybe], near[maybe]
            found[key] = (first, near, len(grams))
    return found


def _gram_holders(frequent: np.ndarray, places: np.ndarray):
    """(gram, family, other): the least and the greatest class that have an n-gram among their first, once a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := _ordered_grams(batch, frequent, places):
                firsts = [first for first, _, _ in found.values()]
                grams = np.concatenate(firsts)
                holders = np.repeat(np.fromiter(found, np.int64, len(found)), [len(f) for f in firsts])
                order = np.argsort(grams)
                grams, holders = grams[order], holders[order]
                starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
                yield pa.record_batch([pa.array(grams[starts].view(np.int64)),
                                       pa.array(np.minimum.reduceat(holders, starts)),
                                       pa.array(np.maximum.reduceat(holders, starts))], names=["gram", "family", "other"])
    return run


def _first_grams(frequent: np.ndarray, places: np.ndarray, shared: np.ndarray):
    """(gram, class, size, near) of the first n-grams that several classes may have, once for equal sets of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := _ordered_grams(batch, frequent, places, shared):
                firsts, nears, sizes = zip(*found.values())
                counts = [len(f) for f in firsts]
                yield pa.record_batch([pa.array(np.concatenate(firsts).view(np.int64)),
                                       pa.array(np.repeat(np.fromiter(found, np.int64, len(found)), counts)),
                                       pa.array(np.repeat(np.array(sizes), counts)), pa.array(np.concatenate(nears))],
                                      names=["gram", "class", "size", "near"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(class, n-grams) from (class, text); texts of another set, which a repeated doc_id brings along, are left out."""
    for batch in batches:
        found = [(key, s.tobytes()) for key, s in zip(batch.column(0).to_pylist(), map(shingles, texts(batch)))
                 if len(s) and _class_key(s) == key]
        yield pa.record_batch([pa.array([k for k, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())],
                              names=["class", "grams"])


class _Groups:
    """Union-find over the sets of a block."""

    def __init__(self, n: int) -> None:
        self.of = np.arange(n)

    def join(self, members: np.ndarray) -> None:
        groups = np.unique(self.of[members])
        if len(groups) > 1:
            self.of[np.isin(self.of, groups)] = groups[0]


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the least index that links lead to, from one walk of the sets' prefix tree."""
    sizes, groups = np.array([len(s) for s in sets]), _Groups(len(sets))
    grams, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # Frequent first, so that like sets share long paths; n-grams of one set alone add to no overlap.
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    rank, shared = rank[inverse], counts[inverse] > 1
    rank, owner = rank[shared], owner[shared]
    holders = owner[np.argsort(rank, kind="stable")]
    ends = np.concatenate([[0], np.cumsum(np.bincount(rank, minlength=1))])
    order = np.lexsort((rank, owner))
    paths = np.split(rank[order], np.searchsorted(owner[order], np.arange(1, len(sets))))
    lengths = np.array([len(p) for p in paths])
    by_path = sorted(range(len(sets)), key=lambda i: paths[i].tolist())
    walk = [(0, len(sets), 0, np.zeros(len(sets), np.int64))]
    while walk:
        first, stop, depth, overlap = walk.pop()
        inside = np.array(by_path[first:stop])
        # The stretch that all sets of this branch share: sorted, so that of the outermost two.
        a, b = paths[inside[0]][depth:], paths[inside[-1]][depth:]
        differs = np.flatnonzero(a[:len(b)] != b[:len(a)])
        stretch = a[:differs[0] if len(differs) else min(len(a), len(b))]
        if len(stretch):
            met = np.concatenate([holders[ends[g]:ends[g + 1]] for g in stretch])
            overlap = overlap + np.bincount(met, minlength=len(sets))
            depth += len(stretch)
        remains = np.minimum(lengths - overlap, lengths[inside].max() - depth)
        reach = overlap + remains
        open_ends = (100 + percent) * reach >= percent * (sizes + sizes[inside].min())
        of = groups.of[inside]
        if (of == of[0]).all():
            open_ends &= groups.of != of[0]
        if not open_ends.any():
            continue
        ended = inside[lengths[inside] == depth]
        for i in ended:
            near = np.flatnonzero((100 + percent) * overlap >= percent * (sizes + sizes[i]))
            groups.join(np.append(near[overlap[near] > 0], i))
        if len(ended) < len(inside):
            rest = first + len(ended)
            heads = np.array([paths[i][depth] for i in by_path[rest:stop]])
            cuts = [0, *(np.flatnonzero(np.diff(heads)) + 1), len(heads)]
            walk += [(rest + x, rest + y, depth, overlap) for x, y in zip(cuts, cuts[1:])]
    return groups.of


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the sets of one block into their groups."""
    rows = rows.drop_duplicates("class").sort_values("class")
    names = rows["class"].to_numpy()
    groups = linked_groups([np.frombuffer(g, np.uint64) for g in rows["grams"]])
    own = np.arange(len(names)) != groups
    return pd.DataFrame({"a": names[own], "b": names[groups[own]]})


def _joined_blocks(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).applyInPandas(lambda rows: _block_links(rows), "a long, b long")


def _class_links(sets: DataFrame, families: DataFrame, block: int) -> DataFrame:
    """Links between the classes of ``sets`` (class, grams) that meet in one of ``families`` (member, family).

    Small families share blocks.  A family of more than ``block`` sets is spread over several, each with the set that
    the family is named for; whatever is not in its largest group afterwards then meets all of its blocks.
    """
    counts = families.groupBy("family").agg(F.count("*").alias("n"))
    spread = F.pmod(F.xxhash64("member"), F.ceil(F.col("n") / block))
    mixed = F.pmod(F.xxhash64("family"), F.lit(2 * families.count() // block + 1))
    large = F.col("n") > block
    placed = (families.join(counts, "family")
              .select("member", "n", F.when(large, F.col("family")).alias("family"),
                      F.when(large, spread).otherwise(mixed).alias("block")))
    members = materialize(placed.join(sets, F.col("member") == F.col("class"))
                          .select("class", "family", "block", "n", "grams"))
    heads = (members.where(F.col("class") == F.col("family"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / block) - 1))))
    links = materialize(_joined_blocks(members.unionByName(heads), "family", "block"))
    large = members.where(F.col("family").isNotNull())
    if large.isEmpty():
        return links
    groups = large.join(connected(links), F.col("class") == F.col("member"), "left").withColumn(
        "component", F.coalesce("component", "class"))
    largest = (groups.groupBy("family", "component").count().groupBy("family")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    apart = groups.join(largest, "family").where("component <> largest").select("class", "family", "n", "grams")
    parts = apart.groupBy("family").agg(F.ceil(F.count("*") / block).alias("parts"))
    apart = (apart.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("class", F.lit(1)), F.col("parts")))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / block) - 1))))
    meeting = (large.join(parts, "family").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .select("class", "family", "block", "part", "grams"))
    return links.union(_joined_blocks(meeting.unionByName(apart.select(meeting.columns)), "family", "block", "part"))


def similar_documents(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its n-gram count and the smallest doc_id that links lead to.

    Returns doc_id, n_shingles and component_id; a document without links is its own component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    read = materialize(docs.mapInArrow(_classes, "doc_id long, size long, class long, gram long"))
    own = read.where(F.col("gram").isNull()).drop("gram")
    often = (read.where(F.col("gram").isNotNull()).groupBy("gram").agg(F.sum("size").alias("n"))
             .where(F.col("n") >= max(3, FREQUENT_SHARE * own.count())).orderBy(F.desc("n"), "gram").limit(FREQUENT_GRAMS))
    often = np.array([r.gram for r in often.collect()] + [0], np.int64).view(np.uint64)  # the 0 stands for none
    order = np.argsort(often)
    # Batches give each n-gram once, so it is spread by n-gram first and aggregated only once.
    shared = materialize(docs.mapInArrow(_gram_holders(often[order], -order), "gram long, family long, other long")
                         .repartition("gram").groupBy("gram").agg(F.min("family").alias("family"), F.max("other").alias("other"))
                         .where("family <> other").select("gram"))
    met = materialize(docs.mapInArrow(_first_grams(often[order], -order, membership_bits(shared, "gram")),
                                      "gram long, class long, size long, near boolean").join(shared, "gram").distinct())
    # The smallest set that one of this size can be linked with has this many n-grams in common with it.
    least = F.floor(F.ceil(F.col("size") * PERCENT / 100) * (100 - PERCENT) / 100) + 1
    able = met.groupBy("class", "size").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("class")
    near = materialize(met.where("near").join(able, "class").select("gram", "class"))
    hubs = (near.groupBy("gram").agg(F.min("class").alias("family"), F.max("class").alias("other"))
            .where("family <> other").drop("other"))
    families = materialize(near.join(hubs, "gram").select(F.col("class").alias("member"), "family").distinct())
    classes = own.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("first_id"))
    compared = classes.join(families, F.col("class") == F.col("member"), "left_semi")
    sets = (docs.join(compared, F.col("doc_id") == F.col("first_id")).select("class", "text")
            .mapInArrow(_sets, "class long, grams binary").dropDuplicates(["class"]))
    groups = connected(_class_links(sets, families, block))
    named = classes.join(groups, F.col("class") == F.col("member"), "left")
    least = named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("first_id").alias("least_id"))
    named = named.join(least, "component", "left").select("class", F.coalesce("least_id", "first_id").alias("component_id"))
    return (own.join(named, "class", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of similar n-gram sets: doc_id, n_shingles, component_id."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of linked ones, that of the smallest doc_id; columns stay as they are.

    Rows that repeat both the doc_id that stays and its text are reduced to one; rows without a doc_id all stay.
    """
    kept = (similar_documents(docs).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct())
    found = docs.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").dropDuplicates(["doc_id", "text"])
    return found.union(docs.where(F.col("doc_id").isNull()))
