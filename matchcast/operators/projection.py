"""Projecting final tables: every remaining fixture of a competition is played thousands of times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators import goals

SEASONS = 10_000        # drawn for each competition; the error of a chance is at most 0.005
SCORES = [(home, away) for home in range(goals.MAX_GOALS + 1) for away in range(goals.MAX_GOALS + 1)]  # as in goals.grid_cells
PROJECTED = ("feed_id long, league_id long, team string, played long, points long, remaining long, "
             "expected_points double, p_first double, mean_position double")


def final_places(standing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of first place and mean place of each team over drawn seasons (rows); ties are shared."""
    first, place = np.empty(standing.shape[1]), np.empty(standing.shape[1])
    for t in range(standing.shape[1]):
        above = (standing > standing[:, t:t + 1]).sum(1)
        level = (standing == standing[:, t:t + 1]).sum(1)
        first[t], place[t] = np.mean((above == 0) / level), np.mean(above + (level + 1) / 2)
    return first, place


def play_out(teams: pd.DataFrame, fixtures: pd.DataFrame) -> pd.DataFrame:
    """Projected table of one feed from its teams so far and the score grids of its fixtures."""
    teams, fixtures = teams.sort_values("team"), fixtures.sort_values("fixture_id")
    number = {name: i for i, name in enumerate(teams["team"])}
    so_far = teams[["points", "gd", "gf"]].to_numpy(np.int64)
    points, difference, scored = (np.tile(so_far[:, k], (SEASONS, 1)) for k in range(3))
    expected, remaining = so_far[:, 0].astype(float), np.zeros(len(teams), np.int64)
    rng = np.random.default_rng(int(teams["feed_id"].iloc[0]))
    for home, away, cells, p in zip(fixtures["home_team"], fixtures["away_team"], fixtures["cells"], fixtures["p"]):
        score, p = np.array([list(c) for c in cells]), np.asarray(p) / np.sum(p)
        win, draw = p[score[:, 0] > score[:, 1]].sum(), p[score[:, 0] == score[:, 1]].sum()
        drawn = score[np.minimum(np.searchsorted(p.cumsum(), rng.random(SEASONS)), len(p) - 1)]
        for team, own, other, chance in ((home, drawn[:, 0], drawn[:, 1], win), (away, drawn[:, 1], drawn[:, 0], 1 - win - draw)):
            t = number[team]
            points[:, t] += 3 * (own > other) + (own == other)
            difference[:, t] += own - other
            scored[:, t] += own
            expected[t] += 3 * chance + draw
            remaining[t] += 1
    first, place = final_places((points * 100_000 + difference + 50_000) * 100_000 + scored)
    return teams[["feed_id", "league", "team", "played", "points"]].rename(columns={"league": "league_id"}).assign(
        remaining=remaining, expected_points=expected, p_first=first, mean_position=place)


def play_feed(teams: pd.DataFrame, grids: pd.DataFrame) -> pd.DataFrame:
    """``play_out`` for fixtures that bring only the weights of their grids; the scores are the same in all."""
    return play_out(teams, grids.assign(cells=[SCORES] * len(grids)))


def project_season(teams: DataFrame, fixtures: DataFrame, table: DataFrame, params: DataFrame) -> DataFrame:
    """Expected points, chance of finishing first and mean final place of every team of a feed.

    ``table`` is the league table; each league's latest season counts. Scores are drawn from the goal
    model with a seed for each feed. Feeds without fixtures or goal-model parameters give no rows.
    """
    latest = table.groupBy("league_id").agg(F.max("season").alias("season"))
    now = table.join(latest, ["league_id", "season"]).select("league_id", "team", "played", "points", "gd", "gf")
    grids = goals.pair_grids(fixtures, params).select(*goals.PAIR_KEY, F.transform("raw_cells", lambda c: c["raw"]).alias("p"))
    played = goals.join_grids(fixtures.select(F.col("feed_id").alias("feed"), "fixture_id", *goals.PAIR_KEY), grids).select(
        "feed", "fixture_id", "home_team", "away_team", "p")
    listed = teams.join(now, ["league_id", "team"], "left").na.fill(0, ["played", "points", "gd", "gf"]).join(
        played.select(F.col("feed").alias("feed_id")).distinct(), "feed_id", "left_semi")
    listed = listed.select("feed_id", F.col("league_id").alias("league"), "team", "played", "points", "gd", "gf")
    return listed.groupBy("feed_id").cogroup(played.groupBy("feed")).applyInPandas(play_feed, PROJECTED)
