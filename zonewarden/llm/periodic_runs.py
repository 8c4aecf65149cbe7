"""Find stretches of words that repeat with a fixed period, and collapse them to their first period.

A run is a stretch of at least two periods that no neighbouring word extends.  Every run holds a Lyndon word as long as
its period, for one of two opposite orders of the words, which no longer Lyndon word starting there hides.  Grouping
suffixes from the highest group to the lowest, as the first phase of a suffix sorter, gives the longest Lyndon word at
every place directly; each one found is extended to both sides as far as the words a period apart are equal.

Only words that belong to some repeated short sequence of words can lie in a run that is long enough, so all others are
left out before the grouping.  Each document is handled by itself, whatever its length.  A null text has no words; rows
that repeat stay apart, each with its own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewarden.llm.words import gram_hashes, mix, texts

#: Shorter runs are left alone.
MIN_WORDS = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of ``letters``.

    A group holds the suffixes that start with the same word, as far as it is known; its number is the rank of its
    first suffix.  From the highest group on, the words of a group are final.  Each is appended to the nearest suffix
    before it that lies in a lower group, which thereby moves up, out of its own group.
    """
    n = len(letters)
    ordered = np.sort(letters)
    ranks = np.searchsorted(ordered, letters)
    group, before, found = ranks.tolist(), [-1] * n, [0] * n
    starts, sizes = np.unique(ranks, return_counts=True)
    size = dict(zip(starts.tolist(), sizes.tolist()))
    length = dict.fromkeys(size, 1)
    members = dict(zip(size, (part.tolist() for part in np.split(np.argsort(ranks, kind="stable"), np.cumsum(sizes)[:-1]))))
    for rank in range(n - 1, -1, -1):
        if rank not in members:
            continue
        chars, appended = length[rank], {}
        for i in sorted(members.pop(rank)):
            if group[i] != rank:  # it has moved up since
                continue
            found[i] = chars
            at = i - 1
            while at >= 0 and group[at] >= rank:
                at = before[at]
            before[i] = at
            if at >= 0:
                appended[at] = appended.get(at, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for at, times in appended.items():
            moves.setdefault((group[at], times), []).append(at)
        for old, times in sorted(moves, reverse=True):  # of one group, those with more words appended rank higher
            moved = moves[old, times]
            size[old] -= len(moved)
            new = old + size[old]
            size[new], length[new], members[new] = len(moved), length[old] + times * chars, moved
            for at in moved:
                group[at] = new
    return np.array(found, np.int64)


def _block_names(letters: np.ndarray) -> list[np.ndarray]:
    """For every power of two, numbers that are equal where blocks of that length are."""
    names = [letters]
    while 2 * (width := 1 << len(names) - 1) <= len(letters):
        last = names[-1]
        pairs = last[:-width] * np.int64(len(letters) + 1) + last[width:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
    return names


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many letters from ``a`` and ``b`` (a < b) on, or back from before them, are the same."""
    total, n = np.zeros(len(a), np.int64), len(names[0])
    for level in range(len(names) - 1, -1, -1):
        width = 1 << level
        i, j = (a - total - width, b - total - width) if back else (a + total, b + total)
        fits = np.flatnonzero((i >= 0) & (j + width <= n))
        total[fits[names[level][i[fits]] == names[level][j[fits]]]] += width
    return total


def runs(letters: np.ndarray) -> np.ndarray:
    """All runs of a sequence of small integers, as rows (start, length, period) in order."""
    letters = np.unique(letters, return_inverse=True)[1].astype(np.int64)
    names, rows = _block_names(letters), [np.zeros((0, 3), np.int64)]
    for order in (letters, -letters):
        period = lyndon_lengths(order)
        # A run holds a Lyndon word of its period and at least one letter after it, which equals the word's first.
        after = np.append(letters, -1)[np.arange(len(letters)) + period]
        at = np.flatnonzero(after == letters)
        period = period[at]
        left = _common(names, at, at + period, back=True)
        length = left + period + _common(names, at, at + period, back=False)
        rows.append(np.column_stack([at - left, length, period])[length >= 2 * period])
    found = np.unique(np.concatenate(rows), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _repeated(letters: np.ndarray, n: int) -> np.ndarray:
    """Which letters belong to a sequence of ``n`` that occurs more than once (a few others may be marked too)."""
    grams = gram_hashes(mix(letters.astype(np.uint64) + np.uint64(1)), n)
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    edges = np.zeros(len(letters) + 1, np.int64)
    if len(again):
        first = np.flatnonzero(np.isin(grams, again))
        np.add.at(edges, first, 1)
        np.add.at(edges, first + n, -1)
    return np.cumsum(edges)[:-1] > 0


def word_runs(words: list[bytes], min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs of at least ``min_words`` words, as rows (start, length, period) by start, then period."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    letters = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    # Of a run, all but one period recurs a period later: at least half of its words in one piece.
    kept = _repeated(letters, max(1, (min_words + 1) // 2))
    if not kept.any():
        return np.zeros((0, 3), np.int64)
    # The first word left out after a kept stretch stays as a letter of its own, which no run crosses.
    borders = ~kept & np.append(False, kept[:-1])
    letters[borders] = len(number) + np.arange(borders.sum())
    places = np.flatnonzero(kept | borders)
    found = runs(letters[places])
    found = found[found[:, 1] >= min_words]
    found[:, 0] = places[found[:, 0]]
    return found


def collapsed(words: list[bytes], found: np.ndarray) -> list[bytes]:
    """``words`` without those that some run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]


def _searched(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for text in texts(batch):
                words = (text or "").encode("utf-8", "surrogatepass").split()  # at ASCII white space
                found.append(word_runs(words, min_words))
                left.append(b" ".join(collapsed(words, found[-1]) if len(found[-1]) else words))
            rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
            structs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(_RUN))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), structs),
                                   pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its runs of at least ``min_words`` words, and its text without them.

    Returns doc_id, runs (start, length and period in words, from word 0) and collapsed: the words outside runs and
    those of each run's first period, joined by one space.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _searched(min_words), f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One line for each document of :func:`periodic_runs`: how many runs, the longest one, and digests of the whole result.

    Of runs of one length, the one that starts first is shown, then that of the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
