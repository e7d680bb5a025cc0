"""Quality classifier: a factorisation machine over hashed words, structure and length.

Pairwise interactions have low rank, so the sum over all pairs of features is half the difference
between the squared sum and the sum of squares, in time linear in the features. The model learns
from a bounded sample of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.llm.text import fold, in_small_batches, whole

BUCKETS = 4096
RANK = 8
SAMPLE_DOCS = 4000
THRESHOLD = 0.3
WORDS_AT_ONCE = 200_000
STRUCTURE = 12          # dense features behind the word buckets
LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; an empty text has the constant feature alone.

    Words count by their last three bytes, as shares of all words; then come structure statistics
    and the length.
    """
    counts, n, rest = np.zeros(BUCKETS), 0, text
    while rest:
        words = rest.split(None, WORDS_AT_ONCE)
        rest = words.pop() if len(words) > WORDS_AT_ONCE else b""
        hashed = np.fromiter((crc32(w[-3:]) for w in words), np.int64, len(words))
        counts += np.bincount(hashed % BUCKETS, minlength=BUCKETS)
        n += len(words)
    used = np.flatnonzero(counts)
    chars = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, lines = max(len(text), 1), text.split(b"\n")
    share = lambda marks: chars[list(marks)].sum() / size
    structure = np.array([
        1.0, share(range(65, 91)), share(range(48, 58)), share(b"#*$%&|<>"), share(b"!?"), share(b".,;:"),
        chars[LETTERS].sum() / size, share(b"\n") * 10, 1 - len(set(lines)) / len(lines),
        len(used) / max(n, 1) ** 0.5 / 10, np.log1p(n) / 10, np.log1p(size / max(n, 1)) / 3])
    return (np.append(used, BUCKETS + np.arange(STRUCTURE)),
            np.append(np.sqrt(counts[used] / max(n, 1)), structure).astype(np.float32))


class FactorisationMachine:
    def __init__(self, size: int = BUCKETS + STRUCTURE, seed: int = 5):
        self.linear = np.zeros(size, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, RANK)).astype(np.float32)

    def margin(self, index: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray]:
        """Log odds, and the summed factors that the gradient needs."""
        v = self.factors[index] * value[:, None]
        total = v.sum(0)
        return float(self.linear[index] @ value + 0.5 * (total @ total - (v * v).sum())), total

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text))[0], -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6, rate: float = 0.1) -> FactorisationMachine:
        """Adaptive-gradient descent on the logistic loss, one document at a time."""
        if not rows:
            self.factors[:] = 0
        rng = np.random.default_rng(3)
        seen, seen_factors = np.full(len(self.linear), 1e-3), np.full(self.factors.shape, 1e-3)
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                index, value, label = rows[i]
                z, total = self.margin(index, value)
                error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - label
                g = error * value
                h = g[:, None] * (total - self.factors[index] * value[:, None]) + 1e-5 * self.factors[index]
                seen[index] += g * g
                seen_factors[index] += h * h
                self.linear[index] -= rate * g / np.sqrt(seen[index])
                self.factors[index] -= rate * 0.5 * h / np.sqrt(seen_factors[index])
        return self


def train(labelled: DataFrame, docs: DataFrame, sample: int = SAMPLE_DOCS) -> FactorisationMachine:
    """Fit on at most ``sample`` of the ``labelled`` ids (doc_id, quality), drawn by hash.

    Only those ids are broadcast, and only feature vectors of bounded size reach the driver. Null
    labels are left out. Without labels every score is one half.
    """
    drawn = (labelled.where("quality is not null and doc_id is not null").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *features(t), q) for i, t, q in zip(batch["doc_id"], batch["text"], batch["quality"])]
            yield pd.DataFrame(rows, columns=["doc_id", "features", "amounts", "quality"])

    rows = (in_small_batches(docs).select("doc_id", whole().cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
            .mapInPandas(extract, "doc_id long, features array<int>, amounts array<float>, quality int").collect())
    rows.sort(key=lambda r: (r.doc_id, r.quality, len(r.features)))
    return FactorisationMachine().fit([(np.array(r.features), np.array(r.amounts, np.float32), r.quality) for r in rows])


def classify(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` plus score (0 to 1, higher is better) and predicted; a null text is empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return in_small_batches(docs).withColumn("score", score(whole().cast("binary"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of them is held out of the training."""
    docs = tables.read(spark, folder, "documents", ["doc_id", "text"])
    labels = tables.read(spark, folder, "labels", ["doc_id", "quality"])
    model = train(labels.where(fold() != 0), docs)
    return classify(docs.withColumn("held_out", fold() == 0), model).select("doc_id", "held_out", "score", "predicted")
