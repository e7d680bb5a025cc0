"""Selecting feature rows: evaluation windows, seasons, train/test splits, time-ordered folds,
repeatable samples and category codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.features import MODEL_INPUTS, complete_rows
from matchcast.session import cut_lineage

CUTOFF = "2025-08-01"
N_FOLDS = 5


def evaluation_rows(features: DataFrame, as_of, window_days: int = 60) -> DataFrame:
    """Complete home rows dated within ``[as_of - window_days, as_of]``."""
    d = F.lit(as_of).cast("date")
    rows = complete_rows(features).filter(
        (F.col("is_home") == 1) & (F.col("match_date") >= F.date_sub(d, window_days))
        & (F.col("match_date") <= d)
    )
    return rows.select("match_id", "league_id", "match_date", "result")


def season_rows(features: DataFrame, season: str | None = None) -> DataFrame:
    """Complete home rows of ``season``, or of each league's latest season among them.

    The latter are read twice, so they are stored first; the features are not computed again.
    """
    rows = complete_rows(features).filter(F.col("is_home") == 1)
    if season is not None:
        rows = rows.filter(F.col("season") == season)
    else:
        rows = cut_lineage(rows.select("match_id", "league_id", "season", "result"))
        latest = rows.groupBy("league_id").agg(F.max("season").alias("season"))
        rows = rows.join(latest, ["league_id", "season"], "left_semi")
    return rows.select("match_id", "league_id", "season", "result")


def time_split(features: DataFrame, cutoff=CUTOFF, inputs=MODEL_INPUTS) -> DataFrame:
    """Complete rows labelled 'train' before ``cutoff`` and 'test' from it on."""
    return complete_rows(features, inputs).withColumn(
        "split", F.when(F.col("match_date") < F.lit(cutoff).cast("date"), "train").otherwise("test")
    )


def time_positions(rows: DataFrame, *first) -> DataFrame:
    """Position 0..n-1 in (match_date, match_id, is_home desc) order, after the columns ``first``.

    Rows are sorted over all tasks; each task's rows then count on from those of the tasks before it.
    """
    order = [*first, "match_date", "match_id", F.col("is_home").desc()]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("n"))    # a row for each task
    before = sizes.select("__part", (F.sum("n").over(Window.orderBy("__part")) - F.col("n")).alias("__before"))
    return placed.withColumn("__part", part).join(F.broadcast(before), "__part").withColumn(
        "position", F.col("__before") + F.col("__place") - F.shiftleft("__part", 33)).drop("__part", "__place", "__before")


def time_series_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Expanding folds: with t = n div (folds + 1), fold k tests the k-th block of the last."""
    pos = time_positions(train)
    n = pos.count()
    t = n // (n_folds + 1)
    start = n - n_folds * t
    fold = F.when(F.col("position") >= start,
                  ((F.col("position") - start) / F.lit(max(t, 1))).cast("int"))
    return pos.withColumn("test_fold", F.when(F.lit(t) > 0, fold).cast("int"))


def sample_rows(rows: DataFrame, n: int = 1200, seed: int = 42, keys=("match_id", "team")):
    """A repeatable uniform sample of ``min(n, count)`` rows, independent of partitioning.

    Rows are ranked by a seeded hash of their key; the top-n runs map-side per partition.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return rows.withColumn("__h", h).orderBy("__h", *keys).limit(n).drop("__h")


def category_codes(team_rows: DataFrame) -> DataFrame:
    """Zero-based code of each row's opponent in code-point order within the league."""
    names = team_rows.select("league_id", "opponent").distinct()
    w = Window.partitionBy("league_id").orderBy("opponent")
    codes = names.withColumn("opponent_code", (F.row_number().over(w) - 1).cast("int"))
    return team_rows.join(codes, ["league_id", "opponent"]).select(
        "match_id", "team", "opponent", "opponent_code"
    )
