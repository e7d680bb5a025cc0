"""Scoring feature rows with an outcome model and combining both sides of a fixture.

A model is any object with ``transform(df)`` that adds ``p_loss``, ``p_draw`` and ``p_win`` for
the row's team. ``FixedFormModel`` is a closed-form model over form and head-to-head inputs,
useful as a transparent baseline and for checking downstream reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import argmax3, softmax3

PROBS = ("p_loss", "p_draw", "p_win")


class FixedFormModel:
    """Softmax of (-z, draw_score, z) with z linear in venue, long form and head to head."""

    def __init__(self, home: float = 0.35, bias: float = -0.15, form: float = 0.8,
                 h2h: float = 0.1, draw_score: float = -0.3):
        self.home, self.bias, self.form, self.h2h, self.draw_score = home, bias, form, h2h, draw_score

    inputs = ("is_home", "form20", "opp_form20", "h2h_record")

    def transform(self, df: DataFrame) -> DataFrame:
        z = (F.lit(self.home) * F.col("is_home") + F.lit(self.bias)
             + F.lit(self.form) * (F.col("form20") - F.col("opp_form20"))
             + F.lit(self.h2h) * (F.col("h2h_record") - 1))
        pl, pd_, pw = softmax3(-z, F.lit(self.draw_score), z)
        return df.withColumns({"p_loss": pl, "p_draw": pd_, "p_win": pw})


def score_rows(features: DataFrame, model) -> DataFrame:
    """Add the model's probabilities and the pick (lowest index wins ties)."""
    scored = model.transform(features)
    return scored.withColumn("pick", argmax3(*PROBS))


def predict_bidirectional(sides: DataFrame, model, key: str = "request_id") -> DataFrame:
    """Average a fixture's home-side forecast with its mirrored away-side forecast.

    ``sides`` has two rows per fixture (``side`` 'home' and 'away'). The away vector is reversed
    into the home view. Both rows of a fixture meet in one grouped aggregate.
    """
    s = model.transform(sides)
    home = F.col("side") == "home"
    agg = s.groupBy(key).agg(
        F.avg(F.when(home, F.col("p_loss")).otherwise(F.col("p_win"))).alias("p_loss"),
        F.avg(F.col("p_draw")).alias("p_draw"),
        F.avg(F.when(home, F.col("p_win")).otherwise(F.col("p_loss"))).alias("p_win"),
        F.count(F.lit(1)).alias("n_sides"),
    ).filter(F.col("n_sides") == 2).drop("n_sides")
    return agg.withColumn("pick", argmax3(*PROBS))
