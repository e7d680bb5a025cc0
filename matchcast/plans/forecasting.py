"""Forecasting plans: answering fixture requests and forecasting every feed fixture in bulk.

One lazy plan covers all fixtures: validation, snapshot features from both sides, the outcome
model, head-to-head insights and the goal model's likeliest score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators import goals, scoring, snapshots

HISTORY_TYPE = "array<struct<date:string,result:string,score:string,opponent:string>>"


def fixture_report(requests: DataFrame, team_rows: DataFrame, params: DataFrame,
                   model=None) -> DataFrame:
    """Validation, combined two-sided probabilities, pick, head to head and likeliest score.

    ``team_rows`` carry ``elo_post``; ``params`` are the latest goal-model parameters.
    """
    model = model or scoring.FixedFormModel()
    req = snapshots.trimmed_requests(requests)
    snaps = snapshots.team_snapshot(team_rows)
    pairs = snapshots.h2h_snapshot(team_rows)
    feats = snapshots.fixture_features(req, snaps, pairs)
    checked = snapshots.validate_fixtures(req, snapshots.team_match_counts(team_rows), feats)
    valid = checked.filter("valid").select("request_id")
    probs = scoring.predict_bidirectional(feats.join(valid, "request_id", "left_semi"), model)
    insights = snapshots.h2h_insights(team_rows).select(
        "league_id", F.col("team").alias("home_team"), F.col("opponent").alias("away_team"),
        "meetings", "draw_rate", "history",
    )
    valid_req = checked.filter("valid").select("request_id", *goals.PAIR_KEY)
    grid = valid_req.join(goals.pair_grids(valid_req, params), list(goals.PAIR_KEY)).select(
        "request_id", "scoreline")
    out = (checked.join(probs, "request_id", "left")
           .join(insights, ["league_id", "home_team", "away_team"], "left")
           .join(grid, "request_id", "left"))
    ok = F.col("error").isNull()

    def when_ok(c):
        return F.when(ok, c)

    return out.select(
        "request_id", "league_id", "home_team", "away_team", "error",
        when_ok(F.col("p_loss")).alias("p_loss"), when_ok(F.col("p_draw")).alias("p_draw"),
        when_ok(F.col("p_win")).alias("p_win"), when_ok(F.col("pick")).cast("int").alias("pick"),
        when_ok(F.coalesce(F.col("meetings"), F.lit(0))).cast("int").alias("meetings"),
        when_ok(F.coalesce(F.col("draw_rate"), F.lit("0%"))).alias("draw_rate"),
        when_ok(F.coalesce(F.col("history"), F.expr(f"CAST(array() AS {HISTORY_TYPE})")))
        .alias("history"),
        when_ok(F.col("scoreline")).alias("scoreline"),
    )


def forecast_upcoming_fixtures(fixtures: DataFrame, team_rows: DataFrame, params: DataFrame,
                               model=None) -> DataFrame:
    """Outcome probabilities from both sides, goal-model outcomes and likeliest score per fixture."""
    model = model or scoring.FixedFormModel()
    fx = fixtures.withColumn("fkey", F.struct("feed_id", "fixture_id"))
    snaps = snapshots.team_snapshot(team_rows)
    pairs = snapshots.h2h_snapshot(team_rows)
    feats = snapshots.fixture_features(fx, snaps, pairs, key="fkey")
    known = feats.groupBy("fkey").agg(
        F.min(F.col("elo_diff").isNotNull()).alias("ok")
    ).filter("ok").select("fkey")
    probs = scoring.predict_bidirectional(feats.join(known, "fkey", "left_semi"), model, key="fkey")
    g = goals.pair_grids(fx, params).select(*goals.PAIR_KEY, "gm_loss", "gm_draw", "gm_win",
                                            "scoreline")
    out = fx.join(probs, "fkey", "left").join(g, list(goals.PAIR_KEY), "left")
    return out.select("feed_id", "fixture_id", "league_id", "kickoff", "home_team", "away_team",
                      "p_loss", "p_draw", "p_win", "gm_loss", "gm_draw", "gm_win", "scoreline")


def forecast_with_model(fixtures: DataFrame, team_rows: DataFrame, model) -> DataFrame:
    """Home-side outcome probabilities and pick of every fixture, from both teams' points of view.

    They are null where a team has too few matches in the league or lacks a model input.
    """
    fx = fixtures.withColumn("fkey", F.struct("feed_id", "fixture_id"))
    feats = snapshots.fixture_features(fx, snapshots.team_snapshot(team_rows), snapshots.h2h_snapshot(team_rows), key="fkey")
    known = snapshots.team_match_counts(team_rows).filter(F.col("n") >= snapshots.MIN_MATCHES).select("league_id", "team")
    sides = feats.na.drop(subset=list(snapshots.FIXTURE_FEATURE_COLUMNS)).join(known, ["league_id", "team"], "left_semi")
    probs = scoring.predict_bidirectional(sides, model, key="fkey")
    return fx.join(probs, "fkey", "left").select(
        "feed_id", "fixture_id", "league_id", "home_team", "away_team", *scoring.PROBS, F.col("pick").cast("int").alias("pick"))
