"""Repeated lines against a comparison of all lines, on made-up lines a few edits apart."""

import random

import pytest
from pyspark.sql import functions as F

from zonewarden.llm import line_dedup as ld


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _expected(docs, least, edits):
    """Places of lines that repeat an earlier line that stays, each with the earliest such."""
    near = lambda x, y: x == y or min(len(x), len(y)) >= least and abs(len(x) - len(y)) <= edits and _edits(x, y) <= edits
    kept, gone = [], set()
    for d, t in sorted(docs):
        for i, line in enumerate((t or "").split("\n")):
            if line.strip():
                of = next((place for place, old in kept if near(line, old)), None)
                if of:
                    gone.add((d, i, *of))
                else:
                    kept.append(((d, i), line))
    return gone


def _places(found):
    return {(r.doc_id, r.line_no, r.kept_doc_id, r.kept_line_no) for r in found.collect()}


def _edited(rng, line):
    i, how = rng.randrange(len(line) + 1), rng.randrange(3)
    return line[:i] + ("" if how == 0 else rng.choice("abé ")) + line[i + (how != 1):]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_repeated_lines_match_all_pairs(spark, edits):
    rng = random.Random(2)
    pool = ["".join(rng.choice("abcdé ") for _ in range(rng.choice([3, 6, 7, 20, 33, 90]))) for _ in range(25)]
    for _ in range(150):
        line = rng.choice(pool)
        for _ in range(rng.randrange(1, 5)):
            line = _edited(rng, line)
        pool.append(line)
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 6)))) for i in range(70)] + [(70, None), (71, "")]
    got = ld.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), min_chars=5, edits=edits)
    assert _places(got) == _expected(docs, 5, edits)


def test_many_lines_that_share_a_piece(spark):
    """More lines than the square of their length, so that they are keyed by their rests."""
    rng = random.Random(4)
    docs = [(i, "ab" + "".join(rng.choice("abcdefghijkl") for _ in range(6))) for i in range(400)]
    got = ld.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_chars=5)
    assert _places(got) == _expected(docs, 5, 2)


def test_a_chain_keeps_lines_far_from_what_stays(spark):
    """Each line is two edits from the one before; every other one is far enough from the last kept."""
    word = list("a line of which two letters change at a time")
    docs = []
    for i in range(9):
        docs.append((i, "".join(word)))
        word[2 * i], word[2 * i + 20] = "#", "#"
    got = ld.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert _places(got) == {(i, 0, i - 1, 0) for i in range(1, 9, 2)} == _expected(docs, 20, 2)


def test_short_lines_repeat_exactly_only(spark):
    docs = spark.createDataFrame([(1, "Contents\n\n \nContents"), (2, "Content\n\n \nContents")], "doc_id long, text string")
    assert sorted((r.doc_id, r.line_no, r.kept_doc_id, r.kept_line_no, r.exact) for r in ld.repeated_lines(docs).collect()) == [
        (1, 3, 1, 0, True), (2, 3, 1, 0, True)]


def test_stage_rewrites_texts(spark):
    a, b = "the first of two long lines here", "and a second one, long enough too"
    docs = spark.createDataFrame([(1, f"{a}\n\n{b}", "x"), (2, f"{b}\nnew words that no other line has", "x"), (3, a + ".", "x"),
                                  (4, None, None), (None, "a line of a document without an id", "y"), (5, "", "y"), (5, "", "y")],
                                 "doc_id long, text string, line string")
    kept = ld.without_repeated_lines(docs)
    assert kept.columns == docs.columns
    rows = sorted(((r.doc_id or 0), r.text) for r in kept.where(F.col("text").isNotNull()).collect())
    assert rows == [(0, "a line of a document without an id"), (1, f"{a}\n\n{b}"), (2, "new words that no other line has"),
                    (5, ""), (5, "")]
    assert kept.count() == 6 and ld.without_repeated_lines(docs.limit(0)).count() == 0


def test_lines_that_only_begin_alike_are_not_compared(spark):
    """Of many lines with the same beginning, only two near ones meet."""
    rng = random.Random(5)
    lines = ["the same beginning of many lines " + "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(60, 90))) for _ in range(300)]
    lines.append(lines[7][:-9] + "#" + lines[7][-8:])
    texts = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "key int, line string")
    assert {r.key for r in ld._blocks(ld._outlines(texts, 2)).select("key").distinct().collect()} == {7, 300}
