"""Language identification with a small byte convolutional network, trained in numpy.

Bytes are embedded, convolved with filters of several widths, max-pooled over a fixed-length window
and classified by a softmax. A document's score is the mean over all windows of its whole text. The
model learns from a bounded sample of labelled windows and is a few thousand numbers, so tasks get
it with their code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchcast import tables
from matchcast.llm.text import fold, in_small_batches
from matchcast.session import cut_lineage

WINDOW = 256            # bytes
WINDOWS_AT_ONCE = 64
WIDTHS = (2, 3, 4)      # bytes that a filter sees
FILTERS = 12            # of each width
EMBEDDING = 8
SAMPLE_PER_LANGUAGE = 600
SPARE_DRAWS = 4         # documents drawn for each one wanted, as some windows have no letter
UNKNOWN = "und"


class ByteConvNet:
    """Weights and the forward and backward passes over windows of bytes (0 pads)."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        self.labels, self.widest = labels, max(WIDTHS)
        self.embedding = normal(256, EMBEDDING) * 0.5
        self.filters = normal(self.widest * EMBEDDING, FILTERS * len(WIDTHS)) * 0.3
        self.mask = np.repeat([[EMBEDDING * w > i for w in WIDTHS] for i in range(len(self.filters))], FILTERS, axis=1)
        self.filters *= self.mask
        self.bias = np.zeros(self.filters.shape[1], np.float32)
        self.output = normal(self.filters.shape[1], len(labels)) * 0.1
        self.shift = np.zeros(len(labels), np.float32)

    def patches(self, windows: np.ndarray) -> np.ndarray:
        x = self.embedding[windows].reshape(len(windows), -1)
        seen = np.lib.stride_tricks.sliding_window_view(x, self.widest * EMBEDDING, axis=1)[:, ::EMBEDDING]
        return np.ascontiguousarray(seen)

    def forward(self, windows: np.ndarray):
        patches = self.patches(windows)
        maps = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(len(windows), -1, len(self.bias))
        pooled = np.maximum(maps.max(1) + self.bias, 0)
        scores = pooled @ self.output + self.shift
        p = np.exp(scores - scores.max(1, keepdims=True))
        return patches, maps, pooled, p / p.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = range(0, len(windows), WINDOWS_AT_ONCE)
        return np.concatenate([self.forward(windows[i:i + WINDOWS_AT_ONCE])[3] for i in parts])

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        patches, maps, pooled, p = self.forward(windows)
        p[np.arange(len(p)), target] -= 1
        p /= len(p)
        back = (p @ self.output.T) * (pooled > 0)
        at, row = maps.argmax(1), np.arange(len(p))[:, None]
        best = patches[row, at]                                     # window, filter, patch
        spread = back[:, :, None] * self.filters.T[None]            # the same, into the embedding
        embedding = np.zeros_like(self.embedding)
        for k in range(self.widest):
            np.add.at(embedding, windows[row, at + k], spread[:, :, k * EMBEDDING:(k + 1) * EMBEDDING])
        return {"output": pooled.T @ p, "shift": p.sum(0), "bias": back.sum(0),
                "filters": np.einsum("nf,nfp->pf", back, best) * self.mask, "embedding": embedding}

    def fit(self, windows: np.ndarray, target: np.ndarray, epochs: int = 12, rate: float = 0.01) -> ByteConvNet:
        """Adam on shuffled mini-batches."""
        rng, step, means = np.random.default_rng(11), 0, {}
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), WINDOWS_AT_ONCE):
                part, step = order[i:i + WINDOWS_AT_ONCE], step + 1
                for name, g in self.gradients(windows[part], target[part]).items():
                    m, v = means.get(name, (0.0, 0.0))
                    m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                    means[name] = m, v
                    getattr(self, name)[...] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self


def cut_windows(text: bytes) -> np.ndarray:
    """The whole text in rows of ``WINDOW`` bytes, the last one padded with zeros."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def sample_windows(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """At most ``per_language`` windows (lang, window) of each language, from different documents.

    A document gives one window, at a place drawn from its id, so long texts weigh no more. Counts
    by language set how many documents are drawn, so that a common language fills no task.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = cut_lineage(known.groupBy("lang").agg(F.count(F.lit(1)).alias("documents")))
    places = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    drawn = known.select("lang", F.xxhash64("doc_id", F.length("text")).alias("draw"), "text")
    share = F.shiftrightunsigned("draw", 16) / 2.0**48
    first = Window.partitionBy("lang").orderBy("draw", "window")
    return (
        drawn.join(sizes, "lang").where(share * F.col("documents") <= SPARE_DRAWS * per_language)
        .select("lang", "draw", F.substring("text", (F.pmod("draw", places) + 1).cast("int"), F.lit(WINDOW)).alias("window"))
        .where(F.col("window").rlike(r"\p{L}"))
        .withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
        .select("lang", "window")
    )


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteConvNet | None:
    """Fit the network on a bounded sample of ``labelled`` (doc_id, text, lang); None without any."""
    rows = sorted((r.lang, r.window) for r in sample_windows(labelled, per_language).collect())
    if not rows:
        return None
    labels = sorted({lang for lang, _ in rows})
    windows = np.concatenate([cut_windows(text.encode()[:WINDOW]) for _, text in rows])
    return ByteConvNet(labels).fit(windows, np.array([labels.index(lang) for lang, _ in rows]))


def identify(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """``docs`` plus lang_pred and score, the mean probability of that language over all windows.

    A text that is null or has no letter, or any text without a model, is ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            if text is None:
                found.append((UNKNOWN, 0.0))
                continue
            windows, total = cut_windows(text), np.zeros(len(net.labels))
            for i in range(0, len(windows), WINDOWS_AT_ONCE):
                total += net.probabilities(windows[i:i + WINDOWS_AT_ONCE]).sum(0)
            best = int(total.argmax())
            found.append((net.labels[best], min(1.0, total[best] / len(windows))))
        return pd.DataFrame(found, columns=["lang", "score"])

    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = in_small_batches(docs).select(*names, predict(readable).alias("_found"))
    return rows.select(*names, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of the training."""
    docs = tables.read(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = fold() == 0
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), train(docs.where(~held_out))).drop("text")
