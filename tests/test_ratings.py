"""Elo ratings: known values and laws."""

import datetime as dt

import pandas as pd
import pytest

from matchcast import catalog, tables
from matchcast.operators import ratings
from matchcast.sources import results


def _matches(spark, rows):
    return spark.createDataFrame(
        rows, "match_id long, league_id long, season string, match_date date, home_team string, "
              "away_team string, home_goals int, away_goals int, outcome string")


def test_two_new_teams(spark):
    # Made-up fixtures: a home win, then the same home side in the next season.
    m = _matches(spark, [
        (1, 1, "2020-21", dt.date(2020, 8, 1), "A", "B", 2, 0, "H"),
        (2, 1, "2021-22", dt.date(2021, 8, 1), "A", "C", 0, 0, "D"),
    ])
    got = {r["match_id"]: r for r in ratings.elo_ratings(m).collect()}
    e = 1 / (1 + 10 ** (-60 / 400))
    assert e == pytest.approx(0.585499, abs=1e-6)
    assert got[1]["elo_home_pre"] == 1400.0 and got[1]["elo_away_pre"] == 1400.0
    assert got[1]["elo_home_post"] - 1400 == pytest.approx(8.290026, abs=1e-6)
    assert got[2]["elo_home_pre"] == pytest.approx(1431.217520, abs=1e-6)
    assert got[2]["elo_away_pre"] == 1400.0


def test_draw_and_loss_changes(spark):
    m = _matches(spark, [
        (1, 1, "2020-21", dt.date(2020, 8, 1), "A", "B", 1, 1, "D"),
        (2, 2, "2020-21", dt.date(2020, 8, 1), "A", "B", 0, 1, "A"),
    ])
    got = {r["match_id"]: r for r in ratings.elo_ratings(m).collect()}
    assert got[1]["elo_home_post"] - 1400 == pytest.approx(-1.709974, abs=1e-6)
    assert got[2]["elo_home_post"] - 1400 == pytest.approx(-11.709974, abs=1e-6)


def test_overlapping_seasons_regress_at_every_change_of_label(spark):
    # Made-up fixtures: the third match was put off until the new season had begun.
    m = _matches(spark, [
        (1, 1, "2020-21", dt.date(2021, 5, 1), "A", "B", 2, 0, "H"),
        (2, 1, "2021-22", dt.date(2021, 8, 1), "C", "D", 1, 1, "D"),
        (3, 1, "2020-21", dt.date(2021, 8, 3), "A", "B", 1, 1, "D"),
        (4, 1, "2021-22", dt.date(2021, 8, 9), "E", "A", 1, 1, "D"),
    ])
    got = {r["match_id"]: r for r in ratings.elo_ratings(m).collect()}
    # A has 1408.290026 after its win; each change of label takes a quarter off the gap to 1500.
    assert got[3]["elo_home_pre"] == pytest.approx(1500 - 91.709974 * 0.75 ** 2, abs=1e-6)
    assert got[4]["elo_away_pre"] == pytest.approx(1500 - (1500 - got[3]["elo_home_post"]) * 0.75, abs=1e-9)
    assert got[4]["elo_home_pre"] == 1400.0


def test_changes_cancel_and_carry_over(spark, odd):
    """What one side gains the other loses, and a team's next match starts from its last rating."""
    cur = results.current_matches(tables.deliveries(spark, odd))
    got = ratings.elo_ratings(cur).toPandas()
    assert len(got) == cur.count()
    gain = got["elo_home_post"] - got["elo_home_pre"] + got["elo_away_post"] - got["elo_away_pre"]
    assert gain.abs().max() < 1e-9
    sides = pd.concat([
        got[["league_id", "match_date", "match_id", f"{s}_team", f"elo_{s}_pre", f"elo_{s}_post"]].set_axis(
            ["league_id", "match_date", "match_id", "team", "pre", "post"], axis=1) for s in ("home", "away")])
    sides = sides.merge(cur.select("match_id", "season").toPandas()).sort_values(["match_date", "match_id"])
    before = sides.groupby(["league_id", "team"])[["post", "season"]].shift()
    assert (sides["pre"][before["post"].isna()] == 1400).all()
    same = before["season"] == sides["season"]
    assert same.any() and (sides["pre"] - before["post"])[same].abs().max() < 1e-9


def test_elo_table_holds_latest_ratings(spark, tiny):
    table = catalog.elo_table(spark, tiny).toPandas()
    rated = ratings.elo_ratings(results.current_matches(tables.deliveries(spark, tiny))).toPandas()
    rated = rated.sort_values(["match_date", "match_id"])
    last = {}
    for r in rated.itertuples():
        last[r.league_id, r.home_team], last[r.league_id, r.away_team] = r.elo_home_post, r.elo_away_post
    assert {(r.league_id, r.team): r.elo for r in table.itertuples()} == pytest.approx(last)
    for _, league in table.groupby("league_id"):
        assert sorted(league["rank"]) == list(range(1, len(league) + 1))
        assert league.sort_values("rank")["elo"].is_monotonic_decreasing
