"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a token from vectors of the two tokens before it.  It works
on units: the most frequent tokens are one unit each, the others share a unit
with all that end in the same three bytes.  A token's share of its unit comes
from its count and from a vector of its own, which says after which units it is
more likely than others of its unit.  So every token has a probability, met or
not, and those of all tokens sum to one at most.

There is a vector for every distinct training token.  It says how much oftener
than its unit the token follows each of ``OWN`` groups of units, in logarithms
and drawn to zero for rare tokens, so it takes sums over the corpus alone.
Units whose context vectors point alike are a group.  Vectors of rare tokens
are joined.

Every task trains a copy of the model on all its training texts; the copies'
average, weighted by tokens, is the model.  Batched matrix products then give
the normaliser of every pair of preceding units once, and each token's
normalised log-probability is read from there.

Tokens are lower-cased (A-Z) words between ASCII white space and one end a
text.  Null texts count as empty.  Rows that repeat doc_id and text count once
in the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.llm.words import SPACED, hashed_words, mix, texts
from zonewarden.session import materialize
from zonewarden.sources.tables import read_table

#: Units of the model: single tokens, endings of three bytes, and one for whatever is left.
TOKENS, ENDINGS = 300, 211
UNITS = TOKENS + ENDINGS + 1
SIZE = 24
#: Tokens a step at most, steps for each batch of texts at least, noise tokens for each token, and step size.
STEP, STEPS, NOISE, RATE = 8192, 60, 8, 0.02
#: Tokens whose counts and vectors every task holds (about 7 MB); those of all others are joined, with the same result.
HELD_COUNTS = 1 << 17
#: Length of each token's own vector (a power of two), and how many sightings its prior weighs.
OWN, PRIOR = 8, 5
OWN_COLUMNS = [f"v{i}" for i in range(OWN)]
OWN_FIELDS = ", ".join(f"{c} float" for c in OWN_COLUMNS)
#: The end of a text, as a token.
END = np.uint64(0x454E44)


def text_tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and endings of a text's tokens."""
    words, tails = hashed_words(text, SPACED)
    return np.append(words, END), np.append(tails, 0)


@dataclass
class Units:
    """Which unit each token belongs to, and the counts of frequent tokens."""

    words: np.ndarray  # sorted hashes of frequent tokens
    counts: np.ndarray
    unit: np.ndarray  # of each of them, or -1 where its ending decides
    tails: np.ndarray  # sorted endings that are units
    tail_unit: np.ndarray
    frequency: np.ndarray  # of each unit

    def find(self, words: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit of each token, and its count, or -1 where that isn't held."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        ending = np.minimum(np.searchsorted(self.tails, tails), len(self.tails) - 1)
        units = np.where(self.tails[ending] == tails, self.tail_unit[ending], UNITS - 1)
        own = np.where(held, self.unit[at], -1)
        return np.where(own >= 0, own, units), np.where(held, self.counts[at], -1)


class LogBilinear:
    """Unit vectors as context (one table for each of two places) and as prediction, with a bias for each unit."""

    def __init__(self, frequency: np.ndarray) -> None:
        rng = np.random.default_rng(1)
        small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.noise = frequency / frequency.sum()
        self.drawn = rng.choice(UNITS, 1 << 20, p=self.noise)
        self.parameters = [small(UNITS, SIZE), small(SIZE, SIZE) + np.eye(SIZE, dtype=np.float32), small(SIZE, SIZE),
                           small(UNITS, SIZE), np.log(self.noise).astype(np.float32)]
        self.moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.parameters]
        self.steps = 0

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Scores of every unit after every unit, one and two places before."""
        context, one, two, target, _ = self.parameters
        return context @ one @ target.T, context @ two @ target.T

    def train(self, before: np.ndarray, earlier: np.ndarray, units: np.ndarray, rng: np.random.Generator) -> None:
        """One step: tell each token from noise drawn by frequency."""
        context, one, two, target, bias = self.parameters
        near, far = self.tables()
        n = len(units)
        at = rng.integers(len(self.drawn) - NOISE * n)
        w = np.concatenate([units, self.drawn[at:at + NOISE * n]])
        a, b = np.tile(before, NOISE + 1), np.tile(earlier, NOISE + 1)
        cell_a, cell_b = a * UNITS + w, b * UNITS + w
        logit = near.ravel()[cell_a] + far.ravel()[cell_b] + (bias - np.log(NOISE * self.noise).astype(np.float32))[w]
        slope = 1 / (1 + np.exp(-logit))
        slope[:n] -= 1
        slope /= n
        # Gradients of the score tables, from which those of the vectors are matrix products.
        of_near = np.bincount(cell_a, slope, UNITS * UNITS).reshape(UNITS, UNITS).astype(np.float32)
        of_far = np.bincount(cell_b, slope, UNITS * UNITS).reshape(UNITS, UNITS).astype(np.float32)
        near_target, far_target = of_near @ target, of_far @ target
        gradients = [near_target @ one.T + far_target @ two.T, context.T @ near_target, context.T @ far_target,
                     of_near.T @ (context @ one) + of_far.T @ (context @ two), np.bincount(w, slope, UNITS)]
        self.steps += 1
        for p, (mean, square), g in zip(self.parameters, self.moments, gradients):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= RATE * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-7)

    def groups(self) -> np.ndarray:
        """A 1 for each unit's group as what precedes a token: its signs along the leading axes."""
        rows = (self.parameters[0] @ self.parameters[1]).astype(np.float64)
        rows -= self.noise @ rows
        axes = np.linalg.eigh((rows * self.noise[:, None]).T @ rows)[1]
        signs = rows @ axes[:, 1 - OWN.bit_length():] > 0
        return np.eye(OWN, dtype=np.float32)[signs @ (1 << np.arange(signs.shape[1]))]

    def normalised(self) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each unit's probability is ``near[a, w] + far[b, w]`` less the second result at (a, b)."""
        near, far = self.tables()
        near = near + self.parameters[-1]
        total = np.empty((UNITS, UNITS), np.float32)
        for a in range(UNITS):
            scores = near[a] + far
            top = scores.max(1, keepdims=True)
            total[a] = (np.log(np.exp(scores - top).sum(1, keepdims=True)) + top)[:, 0]
        scale = np.float32(1 / np.log(10))
        return np.stack([near, far]) * scale, total * scale


def _preceding(units: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate([[end, end], units])
    return padded[1:-1], padded[:-2]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of a batch with their endings and counts."""
    for batch in batches:
        parts = [text_tokens(t) for t in texts(batch)]
        words, first, counts = np.unique(np.concatenate([w for w, _ in parts]), return_index=True, return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(np.concatenate([t for _, t in parts])[first]),
                               pa.array(counts.astype(np.int64))], names=["word", "tail", "n"])


def _trained(units: Units):
    """One row a task: its number of tokens, and its copy's parameters times that number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, seen = LogBilinear(units.frequency), np.random.default_rng(2), 0
        end = units.find(np.array([END]), np.array([0]))[0][0]
        for batch in batches:
            parts = []
            for text in texts(batch):
                found = units.find(*text_tokens(text))[0]
                parts.append((*_preceding(found, end), found))
            before, earlier, found = (np.concatenate(x) for x in zip(*parts))
            seen += len(found)
            order, size = rng.permutation(len(found)), min(STEP, len(found) // STEPS + 1)
            for i in range(0, len(order), size):
                at = order[i:i + size]
                model.train(before[at], earlier[at], found[at], rng)
        if seen:
            flat = np.concatenate([p.ravel() for p in model.parameters]).astype(np.float64) * seen
            yield pa.record_batch([pa.array([seen]), pa.array([flat.tobytes()], pa.binary())], names=["n", "sums"])
    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, 0.0
    for batch in batches:
        for count, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            n, sums = n + count, sums + np.frombuffer(data)
    if n:
        yield pa.record_batch([pa.array([n]), pa.array([sums.tobytes()], pa.binary())], names=["n", "sums"])


def _find_units(counts: DataFrame) -> Units:
    """Choose units from the corpus's counts; at most HELD_COUNTS + ENDINGS rows reach the driver."""
    top = counts.orderBy(F.desc("n"), "word").limit(HELD_COUNTS).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    n = top["n"].to_numpy(np.int64)
    single = (np.arange(len(top)) < TOKENS - 1) & (words != END)
    unit = np.where(single, np.arange(len(top)), -1)
    unit[words == END] = TOKENS - 1
    single |= words == END
    alone = top[single].groupby("tail").agg(n=("n", "sum"))
    total = counts.groupBy("tail").agg(F.sum("n").alias("n"))
    whole = total.agg(F.sum("n").alias("n")).first()
    tails = total.where("tail <> 0").orderBy(F.desc("n"), "tail").limit(ENDINGS).toPandas().set_index("tail").sort_index()
    shared = tails.sub(alone.reindex(tails.index, fill_value=0))
    frequency = np.zeros(UNITS)
    frequency[unit[single]] = n[single]
    ending = TOKENS + np.arange(len(tails))
    frequency[ending] = shared["n"]
    frequency[-1] = (whole.n or 0) - frequency[:-1].sum()
    order = np.argsort(words)
    # The last ending is none's, so that the list is never empty.
    return Units(words[order], n[order], unit[order], np.append(tails.index.to_numpy(np.int64), 1 << 24),
                 np.append(ending, UNITS - 1), frequency + 0.5)


def _sum_of(rows: DataFrame) -> np.ndarray | float:
    """The sum of all arrays of ``rows`` (n, sums), most of it taken by tasks."""
    rows = materialize(rows)
    parts = rows.repartition(max(1, int(rows.count() ** 0.5))).mapInArrow(_summed, "n long, sums binary").collect()
    return sum(np.frombuffer(p.sums) for p in parts)


def _preceded(units: Units, groups: np.ndarray):
    """Tokens of a batch with their endings, counts and sums of what precedes them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = units.find(np.array([END]), np.array([0]))[0][0]
        for batch in batches:
            parts = [text_tokens(t) for t in texts(batch)]
            before = np.concatenate([_preceding(units.find(*p)[0], end)[0] for p in parts])
            words, first, at, counts = np.unique(np.concatenate([w for w, _ in parts]), return_index=True, return_inverse=True,
                                                 return_counts=True)
            sums = [pa.array(np.bincount(at, d[before], len(words)).astype(np.float32)) for d in groups.T]
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(np.concatenate([t for _, t in parts])[first]),
                                   pa.array(counts.astype(np.int64)), *sums], names=["word", "tail", "n", *OWN_COLUMNS])
    return run


def _columns(units: Units, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit, count and the further columns of a batch of tokens."""
    word, tail, n, *rest = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
    return units.find(word.view(np.uint64), tail)[0], n, np.stack(rest, 1)


def _unit_sums(units: Units):
    """For each unit the number of its tokens and the sum of what precedes them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, n, sums = _columns(units, batch)
            found = np.stack([np.bincount(unit, c, UNITS) for c in (n, *sums.T)])
            yield pa.record_batch([pa.array([len(n)]), pa.array([found.tobytes()], pa.binary())], names=["n", "sums"])
    return run


def _own_vectors(units: Units, means: np.ndarray):
    """Each token's own vector, from the sums of what precedes it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, n, sums = _columns(units, batch)
            usual = np.maximum(means[unit], 1e-9)
            own = np.log((sums + PRIOR * usual) / ((n[:, None] + PRIOR) * usual))
            own[(unit < TOKENS)[:, None] | (means[unit] == 0)] = 0
            yield pa.record_batch([*batch.columns[:3], *(pa.array(c.astype(np.float32)) for c in own.T)],
                                  names=["word", "tail", "n", *OWN_COLUMNS])
    return run


def _unit_totals(units: Units, groups: np.ndarray):
    """For each preceding unit and unit, the weights of all tokens of the latter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((UNITS, UNITS)), 0
        for batch in batches:
            unit, n, own = _columns(units, batch)
            order = np.argsort(unit, kind="stable")
            unit, n, own = unit[order], n[order], own[order]
            starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            weights = np.exp(groups @ own.T) * (n + 0.5).astype(np.float32)
            total[:, unit[starts]] += np.add.reduceat(weights, starts, axis=1, dtype=np.float64)
            seen += len(n)
        if seen:
            yield pa.record_batch([pa.array([seen]), pa.array([total.tobytes()], pa.binary())], names=["n", "sums"])
    return run


def _scored(units: Units, tables: np.ndarray, total: np.ndarray, groups: np.ndarray, own_vectors: np.ndarray, share: np.ndarray):
    """Each text's sums over tokens with held counts, then one row for each other distinct token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = units.find(np.array([END]), np.array([0]))[0][0]
        for batch in batches:
            ids, keys, rows, words, times, sums, ahead = batch.column(0), [], [], [], [], [], []
            for i, text in enumerate(texts(batch)):
                token, tail = text_tokens(text)
                found, count = units.find(token, tail)
                before, earlier = _preceding(found, end)
                log = tables[0][before, found] + tables[1][earlier, found] - total[before, earlier]
                held = count >= 0
                logs = np.log10(count[held] + 0.5)
                at = np.minimum(np.searchsorted(units.words, token[held]), len(units.words) - 1)
                turned = (groups[before[held]] * own_vectors[at]).sum(dtype=np.float64) / np.log(10)
                model = log.sum(dtype=np.float64) - share[before, found].sum() + logs[found[held] >= TOKENS].sum() + turned
                key = xxhash.xxh64_intdigest((text or "").encode("utf-8", "surrogatepass"))
                other, place, n = np.unique(token[~held], return_inverse=True, return_counts=True)
                ahead.append(np.zeros((1 + len(other), OWN), np.float32))
                for k, d in enumerate(groups[before[~held]].T):
                    ahead[-1][1:, k] = np.bincount(place, d, len(other))
                own = mix(np.array([key ^ i], np.uint64))  # spreads these rows over the join; no token is called so
                keys.append(np.full(1 + len(other), key, np.uint64))
                rows.append(np.full(1 + len(other), i))
                words.append(np.concatenate([own, other]))
                times.append(np.concatenate([[0], n]))
                sums.append((len(token), int((count > 0).sum()), logs.sum(), model))
            if not rows:
                continue
            at, first = np.concatenate(rows), np.cumsum([0] + [len(r) for r in rows[:-1]])
            columns = [np.zeros(len(at), kind) for kind in (np.int64, np.int64, float, float)]
            for column, values in zip(columns, zip(*sums)):
                column[first] = values
            yield pa.record_batch([ids.take(pa.array(at)), pa.array(np.concatenate(keys).view(np.int64)),
                                   pa.array(np.concatenate(words).view(np.int64)), pa.array(np.concatenate(times)),
                                   *map(pa.array, columns), *(pa.array(c.copy()) for c in np.concatenate(ahead).T)],
                                  names=["doc_id", "key", "word", "times", "n_tokens", "n_known", "base", "model",
                                         *(f"before_{c}" for c in OWN_COLUMNS)])
    return run


def text_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (doc_id, text), learnt from all texts of ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (from token counts alone) and score (the model's).
    """
    counts = materialize(training.select("text").mapInArrow(_counted, "word long, tail long, n long")
                         .groupBy("word").agg(F.min("tail").alias("tail"), F.sum("n").alias("n")))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    if not size.tokens:  # nothing to learn from: one made-up end, which no count refers to
        counts = docs.sparkSession.createDataFrame([(int(END), 0, 0)], "word long, tail long, n long")
    units = _find_units(counts)
    model = LogBilinear(units.frequency)
    copies = materialize(training.select("text").mapInArrow(_trained(units), "n long, sums binary"))
    parts = copies.repartition(max(1, int(copies.count() ** 0.5))).mapInArrow(_summed, "n long, sums binary").collect()
    if parts:
        flat = sum(np.frombuffer(p.sums) for p in parts) / sum(p.n for p in parts)
        cuts = np.cumsum([p.size for p in model.parameters])[:-1]
        model.parameters = [x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(flat, cuts), model.parameters)]
    groups = model.groups()
    kinds = "word long, tail long, n long, " + OWN_FIELDS
    preceded = materialize(training.select("text").mapInArrow(_preceded(units, groups), kinds).groupBy("word").agg(
        F.min("tail").alias("tail"), F.sum("n").alias("n"), *[F.sum(c).cast("float").alias(c) for c in OWN_COLUMNS]))
    sums = np.reshape(_sum_of(preceded.mapInArrow(_unit_sums(units), "n long, sums binary")) + np.zeros((1 + OWN) * UNITS), (1 + OWN, UNITS))
    vectors = materialize(preceded.mapInArrow(_own_vectors(units, (sums[1:] / np.maximum(sums[0], 1)).T), kinds))
    weights = _sum_of(vectors.mapInArrow(_unit_totals(units, groups), "n long, sums binary")) + np.zeros(UNITS * UNITS)
    # Half a sighting is for tokens never met.
    share = np.where(np.arange(UNITS) < TOKENS, 0.0, np.log10(weights.reshape(UNITS, UNITS) + 0.5)).astype(np.float32)
    held = vectors.orderBy(F.desc("n"), "word").limit(HELD_COUNTS).select("word", *OWN_COLUMNS).toPandas()
    own = np.zeros((len(units.words), OWN), np.float32)
    if len(held):
        own[np.searchsorted(units.words, held["word"].to_numpy(np.int64).view(np.uint64))] = held[OWN_COLUMNS].to_numpy(np.float32)
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scored(units, *model.normalised(), groups, own, share), "doc_id long, key long, word long, times long, "
        "n_tokens long, n_known long, base double, model double, " + ", ".join(f"before_{c} float" for c in OWN_COLUMNS))
    turned = sum(F.col(f"before_{c}") * F.coalesce(c, F.lit(0.0)) for c in OWN_COLUMNS) / float(np.log(10))
    log = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    total = float(np.log10(size.tokens + 0.5 * (size.distinct + 1)))
    of_text = lambda column: F.max(F.when(F.col("times") == 0, F.col(column))).alias(column)
    copies = F.count_if(F.col("times") == 0)  # of rows that repeat both id and text
    scored = (rows.join(vectors.drop("tail"), "word", "left")
              .groupBy("doc_id", "key").agg(
                  of_text("n_tokens"), of_text("n_known"), of_text("base"), of_text("model"),
                  (F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)) / copies).cast("long").alias("also_known"),
                  (F.sum(log) / copies).alias("joined"), (F.sum(turned) / copies).alias("turned")))
    return scored.select("doc_id", "n_tokens", (F.col("n_known") + F.col("also_known")).alias("n_known"),
                         F.lit(size.tokens).cast("long").alias("train_tokens"),
                         (F.col("base") + F.col("joined") - F.col("n_tokens") * total).alias("base_score"),
                         (F.col("model") + F.col("joined") + F.col("turned")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from those outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
    scores = text_scores(docs, docs.where(fold != 1))
    return scores.select("doc_id", (fold == 1).alias("held_out"), *scores.columns[1:])
