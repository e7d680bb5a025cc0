"""Outcome classifiers: valid probabilities and better than guessing on held-out rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchcast import catalog
from matchcast.operators import features, selection


@pytest.fixture(scope="module")
def split(spark, sf001):
    train, test, _ = catalog._train_test(spark, sf001)
    return train.persist(), test.persist()


def _check(scored):
    s = scored.select((F.col("p_loss") + F.col("p_draw") + F.col("p_win")).alias("s"),
                      F.least("p_loss", "p_draw", "p_win").alias("lo")).agg(
        F.max(F.abs(F.col("s") - 1)).alias("err"), F.min("lo").alias("lo")).first()
    assert s["err"] < 1e-9 and s["lo"] >= 0


def both(split):
    return split[0].unionByName(split[1])


def test_folds_follow_positions(spark, split):
    train, _ = split
    folded = selection.time_series_folds(train).toPandas().sort_values("position")
    n = len(folded)
    t = n // 6
    assert list(folded["position"]) == list(range(n))
    assert folded["test_fold"].isna().sum() == n - 5 * t
    counts = folded["test_fold"].value_counts().to_dict()
    assert all(counts[k] == t for k in range(5))
