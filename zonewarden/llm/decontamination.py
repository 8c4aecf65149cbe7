"""Find passages of test sets inside training documents, by winnowing.

Of every ``span`` consecutive words, both sides keep the k-gram with the least
hash.  Two texts that share ``span`` words therefore keep the same k-gram at
the same place in it, so a join on kept k-grams meets every shared passage;
comparing the words around each meeting then tells how far it reaches.  A test
item of fewer words is one passage, kept by the same rule for its own length.

Words are lower-cased (A-Z) runs of ASCII letters, digits and characters
beyond ASCII.  A null or empty text has no words.  Rows that repeat both id
and text count once; a document's null id is an id like any other, and items
without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.llm.membership import maybe_in, membership_bits
from zonewarden.llm.words import ALPHANUMERIC, gram_hashes, texts, word_hashes
from zonewarden.sources.tables import read_table

#: Words that a shared passage has at least.
SPAN = 10

_KEPT = "id long, text_key long, n_words long, span int, gram long, at int, around array<long>"


def _gram_words(span: int) -> int:
    return (span + 1) // 2


def winnow(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams kept for shared passages of ``span`` words."""
    grams = gram_hashes(words, k := _gram_words(span))
    width = span - k + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    at = np.unique(np.arange(len(windows)) + width - 1 - windows[:, ::-1].argmin(1))
    return at, grams[at]


def _around(words: np.ndarray, at: np.ndarray, span: int, outside: int) -> np.ndarray:
    """The ``span - k`` words before each k-gram, nearest first, then as many after it."""
    k = _gram_words(span)
    reach = span - k
    padded = np.concatenate([np.full(reach, outside, np.uint64), words, np.full(reach, outside, np.uint64)])
    before = padded[at[:, None] + np.arange(reach - 1, -1, -1)]
    return np.concatenate([before, padded[at[:, None] + reach + k + np.arange(reach)]], 1)


def _kept_rows(parts: list[tuple]) -> pa.RecordBatch:
    """One batch of the k-grams of many texts: (id, text_key, n_words, span, positions, hashes, words around)."""
    ids, text_keys, n_words, spans, at, grams, around = zip(*parts)
    counts = [len(x) for x in at]
    each = lambda values, kind: pa.array(np.repeat(np.array(values, kind), counts))
    ends = np.cumsum(np.repeat([x.shape[1] for x in around], counts), dtype=np.int32)
    lists = pa.ListArray.from_arrays(np.concatenate([np.zeros(1, np.int32), ends]),
                                     np.concatenate([x.ravel() for x in around]).view(np.int64))
    rows = np.repeat(np.arange(len(ids)), counts)
    return pa.record_batch([
        pa.array(ids, pa.int64()).take(pa.array(rows)), each(text_keys, np.int64), each(n_words, np.int64),
        each(spans, np.int32), pa.array(np.concatenate(grams).view(np.int64)),
        pa.array(np.concatenate(at).astype(np.int32)), lists,
    ], names=["id", "text_key", "n_words", "span", "gram", "at", "around"])


def _item_grams(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text in zip(batch.column(0).to_pylist(), texts(batch)):
                words = word_hashes(text, ALPHANUMERIC)
                if key is not None and len(words):
                    reach = min(span, len(words))
                    at, grams = winnow(words, reach)
                    parts.append((key, 0, len(words), reach, at, grams, _around(words, at, reach, 1)))
            if parts:
                yield _kept_rows(parts)
    return run


def _document_grams(spans: list[int], known: np.ndarray):
    """Kept k-grams that the filter knows, and for every document one row of span 0 that carries its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text in zip(batch.column(0).to_pylist(), texts(batch)):
                words = word_hashes(text, ALPHANUMERIC)
                text_key = np.uint64(xxhash.xxh64_intdigest((text or "").encode("utf-8", "surrogatepass")))
                signed = text_key.view(np.int64)
                own = np.array([signed ^ np.int64(key or 0)]).view(np.uint64)  # spreads these rows over the join
                parts.append((key, signed, len(words), 0, np.zeros(1, np.int64), own, np.zeros((1, 0), np.uint64)))
                for span in spans:
                    at, grams = winnow(words, span)
                    maybe = np.flatnonzero(maybe_in(known, grams))
                    if len(maybe):
                        parts.append((key, signed, len(words), span, at[maybe], grams[maybe],
                                      _around(words, at[maybe], span, 0)))
            if parts:
                yield _kept_rows(parts)
    return run


def _equal_words(first: int, count: Column) -> Column:
    """How many words agree from the k-gram outwards; ``first`` is 0 before it, 1 after it."""
    side = lambda name: F.slice(name, count * first + 1, count)
    differs = F.array_position(F.zip_with(side("around"), side("item_around"), lambda a, b: a == b), False)
    return F.when(differs == 0, count).otherwise(differs - 1).cast("int")


def shared_passages(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) with its passages that occur in ``items`` (item_id, text).

    Returns doc_id, n_words, passages (array of ``start``, ``stop`` word positions) and item_ids (the distinct
    items they occur in); both arrays are empty for a document that shares nothing.
    """
    spark = docs.sparkSession
    kept = items.select(F.col("item_id").cast("long").alias("id"), "text").mapInArrow(_item_grams(span), _KEPT)
    spans = sorted(r.span for r in kept.select("span").distinct().collect())  # ten at most
    known = membership_bits(kept, "gram")
    grams = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(
        _document_grams(spans, known), _KEPT)
    theirs = kept.select("span", "gram", F.col("id").alias("item_id"), F.col("around").alias("item_around"))
    met = grams.join(theirs, ["span", "gram"], "left")
    k, reach = F.expr("cast((span + 1) div 2 as int)"), F.expr("cast(span div 2 as int)")
    before, after = _equal_words(0, reach), _equal_words(1, reach)
    reaches = met.withColumn("before", before).withColumn("after", after).withColumn("k", k)
    hit = F.col("item_around").isNotNull() & (F.col("before") + F.col("k") + F.col("after") >= F.col("span"))
    passage = F.struct((F.col("at") - F.col("before")).alias("start"),
                       (F.col("at") + F.col("k") + F.col("after")).alias("stop"))
    return (reaches.groupBy("id", "text_key")
            .agg(F.max("n_words").alias("n_words"), F.collect_set(F.when(hit, passage)).alias("passages"),
                 F.collect_set(F.when(hit, F.col("item_id"))).alias("item_ids"))
            .select(F.col("id").alias("doc_id"), "n_words", "passages", "item_ids"))


def covered_words(passages: Column) -> Column:
    """Number of words inside at least one of the passages."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    step = lambda a, p: F.struct(F.greatest(a.upto, p.stop).alias("upto"),
                                 (a.n + F.greatest(F.lit(0), p.stop - F.greatest(a.upto, p.start))).alias("n"))
    return F.aggregate(F.array_sort(passages), start, step, lambda a: a.n)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and in which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids, joined by commas), contaminated.
    """
    found = shared_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))))
    n_hit = covered_words(F.col("passages"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """``docs`` without the documents that share a passage with ``items``; columns stay as they are."""
    found = shared_passages(docs, items, span).where(F.size("passages") > 0).select(F.col("doc_id").alias("found_id"))
    return docs.join(found.distinct(), F.col("doc_id").eqNullSafe(F.col("found_id")), "left_anti")
