"""Pairwise correlation of model inputs and the redundant inputs it reveals."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.features import MODEL_INPUTS

MOMENTS = ["n", "mean", "square", "product"]


@dataclass
class Comoments:
    """Counts, means, squared deviations and products for each pair of columns, over the rows that have both.

    Entry i, j of ``mean`` and ``square`` is about column i; ``product`` is symmetric.
    """
    n: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    product: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Comoments:
        known = ~np.isnan(x)
        start = x[known.argmax(0), np.arange(x.shape[1])]   # a value of each column: a constant one stays exact
        x = np.where(known, x - start, 0)
        known = known.astype(float)
        n, total = known.T @ known, x.T @ known
        some = np.maximum(n, 1)
        return cls(n, np.nan_to_num(start)[:, None] + total / some, (x ** 2).T @ known - total ** 2 / some,
                   x.T @ x - total * total.T / some)

    def __add__(self, other: Comoments) -> Comoments:
        n = self.n + other.n
        gap, share = other.mean - self.mean, self.n * other.n / np.maximum(n, 1)
        return Comoments(n, self.mean + gap * other.n / np.maximum(n, 1), self.square + other.square + gap ** 2 * share,
                         self.product + other.product + gap * gap.T * share)

    def correlation(self) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.product / np.sqrt(self.square * self.square.T)


def feature_correlation(rows: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """Absolute Pearson correlation of every input pair i < j, in one pass.

    Each task sums up its rows by matrix products and hands on one row. Null when either column is
    constant.
    """
    size = len(inputs)

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [Comoments.of(f.to_numpy(float)) for f in frames if len(f)]
        if parts:
            yield pd.DataFrame([[m.ravel() for m in vars(reduce(add, parts)).values()]], columns=MOMENTS)

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [Comoments(*[np.reshape(m, (size, size)) for m in row]) for f in frames for row in f.itertuples(index=False)]
        corr = np.abs(reduce(add, parts).correlation()) if parts else np.full((size, size), np.nan)
        yield pd.DataFrame([(inputs[i], inputs[j], i, j, corr[i, j] if np.isfinite(corr[i, j]) else None)
                            for i in range(size) for j in range(i + 1, size)], columns=["feature_a", "feature_b", "index_a", "index_b", "abs_corr"])

    x = rows.select(*[F.col(c).cast("double").alias(c) for c in inputs])
    return x.mapInPandas(summed, ", ".join(f"{c} array<double>" for c in MOMENTS)).repartition(1).mapInPandas(
        pairs, "feature_a string, feature_b string, index_a int, index_b int, abs_corr double")


def correlated_features(corr: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Inputs correlating above ``threshold`` with any earlier input, with the first partner."""
    hits = corr.filter(F.col("abs_corr") > threshold)
    return hits.groupBy(F.col("feature_b").alias("feature"), F.col("index_b").alias("index")).agg(
        F.min_by("feature_a", "index_a").alias("first_partner"),
        F.max("abs_corr").alias("max_corr"),
    )
