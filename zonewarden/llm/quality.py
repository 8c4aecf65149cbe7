"""Score text quality by how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries hold labelled good and labelled bad texts.  The
difference of a text's two compressed sizes, over their sum, says which kind
it resembles; a logistic curve, which also sees how compressible the text is
(endless repetition compresses well with any dictionary), turns that into the
probability of label 1.

The model is fitted on a bounded sample of labelled rows (``SAMPLE``) and then
scores every whole text.  Null and empty texts are scored as empty ones.
Without labels of both kinds every text scores the share of good labels, or
0.5 if there are none.  Labels that repeat a doc_id count once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.sources.tables import read_table

#: Labelled texts of each kind that the model is fitted on: half fill the dictionaries, half fit the curve.
SAMPLE = 3000
#: Characters that one text gives to that sample; longer texts give pieces from all their parts.
SAMPLE_CHARS = 50_000
#: Pieces of such a text.
PIECES = 25
DICTIONARY_BYTES = 1_200_000
#: Most bytes that one text gives to a dictionary.
LONGEST = 20_000
LEVEL = 3
#: Scores from here on count as good.
THRESHOLD = 0.3


def _encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _dictionary(texts: list[bytes]) -> bytes:
    """Whole texts, as many as the dictionary holds; of one longer than ``LONGEST`` bytes, pieces from all its parts."""
    out, room = [], DICTIONARY_BYTES
    for text in texts:
        if len(text) > LONGEST:
            size = LONGEST // PIECES
            text = b"".join(text[at:at + size] for at in (i * (len(text) - size) // (PIECES - 1) for i in range(PIECES)))
        out.append(text[:room])
        room -= len(out[-1])
        if not room:
            break
    return b"\n".join(out)


def _features(sizes: np.ndarray) -> np.ndarray:
    """From the sizes (good, bad, none: dictionary used; raw) to the terms of the logistic curve."""
    good, bad, plain, raw = sizes.T
    lean, ratio, alone = (bad - good) / (bad + good), np.log((good + bad + 20) / (raw + 20)), plain / (raw + 20)
    return np.stack([np.ones_like(lean), lean, ratio, lean * lean, ratio * ratio, lean * ratio, alone, alone * alone,
                     alone * lean, alone * ratio], 1)


@dataclass
class CompressionModel:
    """Two dictionaries and the weights of the curve; compressors are made where it runs."""

    good: bytes = b""
    bad: bytes = b""
    weights: np.ndarray | None = None
    prior: float = 0.5
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def sizes(self, texts) -> np.ndarray:
        if not self._compressors:
            make = lambda **how: zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False, **how)
            raw = lambda data: zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self._compressors = [make(dict_data=raw(self.good)), make(dict_data=raw(self.bad)), make()]
        data = [_encode(t) for t in texts]
        return np.array([[*(len(c.compress(b)) for c in self._compressors), len(b)] for b in data], float).reshape(-1, 4)

    def score(self, texts) -> np.ndarray:
        """Probability of label 1 for each text."""
        if self.weights is None:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(_features(self.sizes(texts)) @ self.weights, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 60) -> np.ndarray:
    """Newton's method with a halved step while the penalised likelihood does not rise."""
    w = np.zeros(x.shape[1])
    loss = lambda w: np.logaddexp(0, -(2 * y - 1) * (x @ w)).sum() + ridge * w @ w / 2
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(good: list[str | None], bad: list[str | None]) -> CompressionModel:
    """Fit on texts of both labels: every other one fills a dictionary, the rest fit the curve."""
    if len(good) < 2 or len(bad) < 2:
        n = len(good) + len(bad)
        return CompressionModel(prior=len(good) / n if n else 0.5)
    model = CompressionModel(_dictionary([_encode(t) for t in good[::2]]), _dictionary([_encode(t) for t in bad[::2]]))
    x = _features(model.sizes(good[1::2] + bad[1::2]))
    y = np.repeat([1.0, 0.0], [len(good) // 2, len(bad) // 2])
    model.weights = _fit_logistic(x, y)
    # The sample holds as many texts of either label as it can; the curve is fitted as the sample stands.
    return model


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def _sampled(text: Column) -> Column:
    """The text, or evenly spaced pieces of it that make up ``SAMPLE_CHARS``."""
    size = SAMPLE_CHARS // PIECES
    start = lambda i: F.floor(i * (F.length(text) - size) / (PIECES - 1)).cast("int") + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(text, start(i), F.lit(size)))
    return F.when(F.length(text) > SAMPLE_CHARS, F.array_join(pieces, "")).otherwise(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> CompressionModel:
    """Fit on at most ``sample`` texts of each label, the first in the order of hashed ids.

    Rows whose crc32(doc_id) is divisible by 5 are held out and never used.
    """
    own = labels.where(F.col("doc_id").isNotNull() & (_fold(F.col("doc_id")) != 0))
    picked = None
    for quality in (1, 0):
        ids = (own.where(F.col("quality") == quality).select(F.col("doc_id").alias("labelled_id")).distinct()
               .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample).withColumn("good", F.lit(quality)))
        picked = ids if picked is None else picked.union(ids)
    # At most 2 * sample ids, so the broadcast and what the driver receives are bounded.
    texts = (docs.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id"))
             .select(F.xxhash64("labelled_id").alias("order"), "good", _sampled(F.col("text")).alias("text")).toPandas().sort_values(["order", "text"]))
    return fit(*[texts["text"][texts["good"] == quality].tolist() for quality in (1, 0)])


def scored(model: CompressionModel, text: Column) -> Column:
    """The model's score of a text column."""
    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(values.tolist()))

    return score(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is labelled good, learnt from the labels outside the held-out fold.

    Returns doc_id, held_out, score and predicted (1 from ``THRESHOLD`` on).
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), scored(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def without_bad(docs: DataFrame, model: CompressionModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose text scores at least ``threshold``; columns stay as they are."""
    return docs.where(scored(model, F.col("text")) >= threshold)
