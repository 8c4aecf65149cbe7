"""Remove lines that repeat an earlier line exactly or up to a few edits.

An edit replaces, inserts or deletes a character.  A line is cut into a few equal parts, of which ``MAX_EDITS`` edits
touch at most as many.  What is left of it without that many parts is hashed, in every way; near lines have such an outline
in common, and lines that do are compared.  Where many lines share one, as those with the same long passage do, they are
cut into more parts, so that less may differ.  Where very many still do, as those of a template, their outlines lack
single characters, up to ``MAX_EDITS`` in every way, which only lines almost as near have in common.

Before that, lines are left out that share no piece of text with another line.  ``MAX_EDITS`` edits touch at most as many
pieces of a line, so of one piece more at least one is the same in two near lines, moved by no more places than there are
edits between it and the nearer end.

A line goes if it is near an earlier line that stays.  So of a chain of lines, each near the one before, those stay that
are far from all kept before them, and every line that goes has a near one left.

Lines are what stands between line feeds.  Order is by doc_id, then line
number from 0.  Blank lines always stay.  Lines shorter than ``MIN_CHARS``,
where a few edits make another word, go only if they repeat one exactly.  A
null text has no lines.  Rows that repeat both doc_id and text count as one
document.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.session import materialize
from zonewarden.sources.tables import read_table

#: Lines from this length on are also compared by edits.
MIN_CHARS = 20
#: Edits up to which a line repeats another, three at most.
MAX_EDITS = 2
#: Equal parts of a line, all but ``MAX_EDITS`` of which a near line has too.
PARTS = 4
#: Parts of lines whose outlines more than ``LIST`` lines share.
MORE_PARTS = 8
#: Lengths from one multiple of this to the next are cut into the same pieces.
STEP = 16
#: Lines that are compared with one another line in a row of the comparison, about.
LIST = 100


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that may go: its place (doc_id, text_key, line_no), its text and a key that equal lines share."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
            .where(F.col("line").rlike(r"\S"))
            .withColumn("key", F.struct(F.xxhash64("line").alias("a"), F.hash("line").alias("b"))))


def _sizes(n: Column, edits: int) -> Column:
    """Lengths by which to cut a line of ``n`` characters: that of the shorter of two near lines is among both lines' lengths."""
    cut = lambda size: F.when(size < STEP, F.greatest(size, F.lit(0))).otherwise(size - size % STEP)
    return F.array_distinct(F.array(*[cut(n - less) for less in range(edits + 1)]))


def _shared_pieces(lines: DataFrame, edits: int, *columns: Column | str) -> DataFrame:
    """``columns`` of each line with hashes of its pieces (piece), one of which any line within ``edits`` has too."""
    n = F.length("line")
    width = F.floor(F.col("size") / (edits + 1)).cast("int")
    pieces = []
    for i in range(edits + 1):
        moved = min(i, edits - i)  # places at most, counted from the nearer end
        start = width * i if i <= edits - i else n - width * (edits + 1 - i)
        pieces += [F.xxhash64("size", F.lit(i), F.substring("line", start + 1 + by, F.greatest(width - moved, F.lit(0))))
                   for by in range(moved + 1)]
    return lines.select("*", F.explode(_sizes(n, edits)).alias("size")).select(*columns, F.explode(F.array(*pieces)).alias("piece"))


def _ways(edits: int, parts: int) -> Column:
    """Every way to leave out ``edits`` of ``parts``: which they are (gone), and the spans of parts that stay.

    A span begins ``moved`` characters late and lacks ``less`` of its length; the last is counted from the end of the line.
    """
    span = lambda start, end, moved, less, last: F.struct(
        F.lit(start).alias("start"), F.lit(end).alias("end"), F.lit(moved).alias("moved"), F.lit(less).alias("less"), F.lit(last).alias("last"))
    ways = []
    for gone in combinations(range(parts), edits):
        # What follows a number of missing parts is moved by at most as many places.
        between = [(start + 1, end, less) for less, (start, end) in enumerate(zip(gone, gone[1:]), 1) if end > start + 1]
        for moves in product(*[range(less + 1) for _, _, less in between]):
            spans = [span(0, gone[0], 0, 0, 0), *[span(start, end, moved, less, 0) for moved, (start, end, less) in zip(moves, between)],
                     span(gone[-1] + 1, parts, 0, 0, 1)]
            ways.append(F.struct(F.lit("-".join(map(str, gone))).alias("gone"), F.array(*spans).alias("spans")))
    return F.array(*ways)


def _outlines(texts: DataFrame, edits: int, parts: int = PARTS) -> DataFrame:
    """key, chars and hashes (piece) of each line without ``edits`` of its ``parts``, in every way; lines within ``edits`` have one in common."""
    text = lambda s: F.substring("line", F.col("width") * s["start"] + s["moved"] + s["last"] * (F.col("chars") - F.col("width") * parts) + 1,
                                 F.greatest(F.col("width") * (s["end"] - s["start"]) - s["less"], F.lit(0)))
    outline = lambda way: F.xxhash64("size", way["gone"], F.transform(way["spans"], text))
    cut = texts.select("key", "line", F.length("line").alias("chars")).select("*", F.explode(_sizes(F.col("chars"), edits)).alias("size"))
    return cut.withColumn("width", F.floor(F.col("size") / parts).cast("int")).select(
        "key", "chars", F.explode(F.array_distinct(F.transform(_ways(edits, parts), outline))).alias("piece"))


def _shortened(lines: DataFrame, edits: int) -> DataFrame:
    """key, chars and hashes (piece) of what is left of each line without up to ``edits`` characters, in every way."""
    left = lines.select("key", F.length("line").alias("chars"), "line", F.lit(1).alias("at"))
    found = left
    for _ in range(edits):
        without = lambda i: F.struct(F.concat(F.substring("line", F.lit(1), i - 1), F.substring("line", i + 1, F.length("line"))).alias("line"),
                                     i.alias("at"))
        left = (left.where(F.col("at") <= F.length("line"))
                .select("key", "chars", F.explode(F.transform(F.sequence("at", F.length("line")), without)).alias("v")).select("key", "chars", "v.*"))
        found = found.union(left)
    return found.select("key", "chars", F.xxhash64("line").alias("piece")).distinct()


def _blocks(outlines: DataFrame) -> DataFrame:
    """Lines by shared outline: key, piece, n (lines that share it) and chars (of the longest); equal sets of lines once."""
    lines = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"), F.bit_xor(F.hash("key")).alias("y"))
    shared = outlines.groupBy("piece").agg(lines.alias("own"), F.max("chars").alias("chars")).where("own.n > 1")
    sets = shared.groupBy("own").agg(F.min("piece").alias("piece"), F.max("chars").alias("chars")).select("piece", "own.n", "chars")
    return outlines.select("key", "piece").join(sets, "piece")


def _earliest_near(texts: DataFrame, blocks: DataFrame, edits: int, state: DataFrame | None = None) -> DataFrame:
    """For lines that have an earlier near one in some block: key, and the place of the earliest such (kept).

    With ``state`` (key, asks, held), only lines that ask are looked up, among those that are held.
    """
    parts = F.ceil(F.col("n") / LIST).cast("int")
    members = blocks.join(texts, "key").withColumn("parts", parts).withColumn("part", F.pmod(F.hash("key"), F.col("parts")))
    asking = held = members
    if state is not None:
        members = members.join(state, "key")
        asking, held = members.where("asks"), members.where("held")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    lists = (held.groupBy("piece", "parts", "part").agg(F.sort_array(F.collect_list(F.struct("first", F.col("line").alias("old")))).alias("olds"))
             .select("piece", F.col("part").alias("old_part"), "olds", every.alias("part")))
    near = lambda found, x: F.coalesce(found, F.when((x["first"] < F.col("first")) & (F.levenshtein("line", x["old"], edits) >= 0), x["first"]))
    found = (asking.select("key", "first", "line", "piece", "part", every.alias("old_part")).join(lists, ["piece", "part", "old_part"])
             .select("key", F.aggregate("olds", F.lit(None).cast(texts.schema["first"].dataType), near).alias("kept")))
    return found.where(F.col("kept").isNotNull()).groupBy("key").agg(F.min("kept").alias("kept"))


def _near_kept(lines: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """Lines near an earlier line that stays: key, and the place of the earliest such (kept)."""
    pieces = _shared_pieces(lines, edits, F.col("key.a").alias("a"))
    common = pieces.groupBy("piece").agg(F.min("a").alias("least"), F.max("a").alias("most")).where("least <> most")
    some = pieces.join(common.select("piece"), "piece").select("a").distinct()
    # Each line's text comes from its first place, so that a line that very many documents repeat is read once.
    wanted = firsts.join(some, F.col("key.a") == F.col("a"), "left_semi").select("first", F.col("first.text_key"), F.col("first.line_no"))
    texts = materialize(lines.join(wanted, ["text_key", "line_no"]).where(F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
                        .select("key", "line", "first").dropDuplicates(["key"]))

    blocks = materialize(_blocks(_outlines(texts, edits)))
    # A line has about chars ** edits outlines that lack single characters, so from that many lines on they are the lesser work.
    for many, finer in ((F.col("n") > LIST, lambda lines: _outlines(lines, edits, MORE_PARTS)),
                        (F.col("n") > F.pow("chars", F.lit(edits)), lambda lines: _shortened(lines, edits))):
        crowded = texts.join(blocks.where(many).select("key").distinct(), "key", "left_semi")
        if not crowded.isEmpty():
            blocks = materialize(blocks.where(~many).union(_blocks(finer(crowded)).select(*blocks.columns)))

    near = materialize(_earliest_near(texts, blocks, edits))
    gone = near.join(texts, "key").select(F.col("first").alias("kept"))
    done = near.join(gone, "kept", "left_anti").select("key", "kept")
    # Of the others, the earliest near line goes itself.  Which of them stay is decided in turns, from the earliest on.
    others = left = materialize(near.join(gone, "kept", "left_semi").select("key"))
    stay = kept = texts.select("key").join(near, "key", "left_anti")
    state = lambda asking, held: asking.select("key", F.lit(True).alias("asks"), F.lit(False).alias("held")).union(
        held.select("key", F.lit(False), F.lit(True)))
    while not left.isEmpty():
        left = materialize(left.join(_earliest_near(texts, blocks, edits, state(left, kept)), "key", "left_anti"))
        both = left.select("key", F.lit(True).alias("asks"), F.lit(True).alias("held"))
        waiting = materialize(_earliest_near(texts, blocks, edits, both).select("key"))
        kept, left = left.join(waiting, "key", "left_anti"), waiting
        stay = stay.union(kept)
        if left.isEmpty():
            done = done.union(_earliest_near(texts, blocks, edits, state(others.join(stay, "key", "left_anti"), stay)))
    return done


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, edits: int = MAX_EDITS) -> DataFrame:
    """Every line of ``docs`` (doc_id, text) that repeats an earlier one, exactly or, from ``min_chars`` on, up to ``edits``.

    Returns doc_id, text_key (a hash of the text), line_no, kept_doc_id, kept_line_no and exact.  The kept line stays
    itself: the earliest near one of those that do, or the line's own first occurrence.
    """
    lines = _lines(docs.select("doc_id", "text"))
    place = F.struct("doc_id", "line_no", "text_key")
    firsts = materialize(lines.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    near = _near_kept(lines.where(F.length("line") >= min_chars), firsts.drop("last"), edits)
    again = firsts.where(F.col("first") < F.col("last")).select("key", F.col("first"))
    goes = again.join(near, "key", "full").select("key", F.coalesce("kept", "first").alias("kept"), F.col("kept").isNull().alias("exact"))
    return (lines.select("doc_id", "text_key", "line_no", "key").join(goes, "key").where(F.col("kept") < place)
            .select("doc_id", "text_key", "line_no", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.line_no").alias("kept_line_no"), "exact").distinct())


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that repeat an earlier line: doc_id, line_no, kept_doc_id, kept_line_no, exact."""
    return repeated_lines(read_table(spark, tables_dir, "documents")).drop("text_key")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` less their repeated lines; documents of which nothing is left go, columns stay as they are."""
    gone = (repeated_lines(docs, min_chars, edits).groupBy(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
            .agg(F.collect_set("line_no").alias("gone_lines")))
    of = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_key"))
    left = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("gone_lines", i))
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    joined = docs.join(gone, of, "left").withColumn("text", text)
    return joined.where(F.col("gone_lines").isNull() | (F.trim("text") != "")).select(*[joined[c] for c in docs.columns])
