"""Season projections, the feature store, cleaned logs, and sources and divisions against plain versions."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from matchcast import catalog, tables
from matchcast.operators import projection, ratings
from matchcast.operators.selection import evaluation_rows, time_split
from matchcast.sources import reconcile


def test_places_against_every_outcome():
    """Three made-up teams and two fixtures with few scores: all outcomes can be listed."""
    teams = pd.DataFrame({"feed_id": 1, "league": 1, "team": ["A", "B", "C"], "played": [2, 2, 2],
                          "points": [3, 1, 3], "gd": [1, -1, 0], "gf": [2, 1, 1]})
    scores, p = [(0, 0), (1, 0), (0, 2)], [0.5, 0.3, 0.2]
    games = [("A", "B"), ("C", "A")]
    fixtures = pd.DataFrame({"fixture_id": [1, 2], "home_team": ["A", "C"], "away_team": ["B", "A"], "cells": [scores] * 2, "p": [p] * 2})
    got = projection.play_out(teams, fixtures).set_index("team")
    first, place, points = dict.fromkeys("ABC", 0.0), dict.fromkeys("ABC", 0.0), dict.fromkeys("ABC", 0.0)
    for drawn in itertools.product(range(3), repeat=2):
        chance = p[drawn[0]] * p[drawn[1]]
        end = {r.team: [r.points, r.gd, r.gf] for r in teams.itertuples()}
        for (home, away), k in zip(games, drawn):
            h, a = scores[k]
            for team, own, other in ((home, h, a), (away, a, h)):
                end[team] = [end[team][0] + 3 * (own > other) + (own == other), end[team][1] + own - other, end[team][2] + own]
        for t in end:
            above, level = sum(v > end[t] for v in end.values()), sum(v == end[t] for v in end.values())
            first[t] += chance * (above == 0) / level
            place[t] += chance * (above + (level + 1) / 2)
            points[t] += chance * end[t][0]
    for t in "ABC":
        assert got.p_first[t] == pytest.approx(first[t], abs=0.03) and got.mean_position[t] == pytest.approx(place[t], abs=0.1)
        assert got.expected_points[t] == pytest.approx(points[t])
    assert got.remaining.tolist() == [2, 1, 1]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_projected_seasons(spark, request, which):
    got = catalog.project_season(spark, request.getfixturevalue(which)).toPandas()
    assert len(got) and got[["feed_id", "team"]].duplicated().sum() == 0
    assert np.allclose(got.groupby("feed_id")["p_first"].sum(), 1)
    n = got.groupby("feed_id")["team"].transform("size")
    assert np.allclose(got.groupby("feed_id")["mean_position"].sum(), got.assign(n=n).groupby("feed_id")["n"].first().map(lambda k: k * (k + 1) / 2))


def test_cleaned_logs_share_matches(spark, sf001):
    got = catalog.clean_match_log(spark, sf001).toPandas()
    assert len(got) == catalog.scrape_team_match_logs(spark, sf001).count() and got["match_id"].notna().mean() > 0.9
    twice = got.merge(got, left_on=["date", "team", "opponent"], right_on=["date", "opponent", "team"])
    assert len(twice) and (twice["match_id_x"].fillna(0) == twice["match_id_y"].fillna(0)).all()
    assert set(got["is_home"]) == {0, 1} and set(got["result"].dropna()) == {0, 1, 2}


def test_sources_agree_and_differ(spark):
    """Made-up deliveries: the later one counts, and a missing score disagrees with nothing."""
    rows = lambda data, more: spark.createDataFrame([(1, "2024-25", "A", b, dt.date(2024, 9, d), h, a, *rest) for b, d, h, a, *rest in data],
                                                    "league_id long, season string, home_team string, away_team string, match_date date, home_goals int, away_goals int, " + more)
    store = rows([("B", 1, 2, 1, 10), ("B", 3, 0, 0, 9), ("C", 5, 1, 1, 11)], "match_id long")
    results = rows([("B", 3, 0, 0, 1, "p", 1), ("B", 4, 0, 1, 1, "p", 2)], "fetched_at long, source_path string, line_no int")
    xg = rows([("C", 5, None, 1, 1, 1, 1), ("D", 6, 3, 0, 1, 1, 1)], "fetched_at long, doc_id long, kickoff long")
    got = {r.away_team: r for r in reconcile.reconcile_sources(store, results, xg).collect()}
    b, c, d = got["B"], got["C"], got["D"]
    assert (b.store_date.day, b.results_date.day, b.xg_date, b.store_score, b.results_score) == (3, 4, None, "0-0", "0-1")
    assert (b.sources, b.dates_agree, b.scores_agree) == (2, False, False)
    assert (c.sources, c.xg_score, c.dates_agree, c.scores_agree) == (2, None, True, True)
    assert (d.sources, d.store_score, d.xg_score, d.dates_agree) == (1, None, "3-0", True)


def test_division_ratings_against_a_plain_loop(spark, tiny):
    matches = tables.read(spark, tiny, "division_results")
    values, label, spans = {}, {}, {}
    for m in sorted(matches.collect(), key=lambda m: (m.league_id, m.match_date, m.match_id)):
        own = values.setdefault(m.league_id, {})
        if label.setdefault(m.league_id, m.season) != m.season:
            label[m.league_id] = m.season
            for t in own:
                own[t] += (1500 - own[t]) / 4
        h, a = own.get(m.home_team, 1400.0), own.get(m.away_team, 1400.0)
        result = 1.0 if m.home_goals > m.away_goals else 0.5 if m.home_goals == m.away_goals else 0.0
        gain = 20 * (result - 1 / (1 + 10 ** ((a - h - 60) / 400)))
        for team, before, after in ((m.home_team, h, h + gain), (m.away_team, a, a - gain)):
            own[team] = after
            key = (m.league_id, m.season, m.division, team)
            n, start, _ = spans.get(key, (0, before, 0))
            spans[key] = (n + 1, start, after)
    got = ratings.elo_by_division(matches).collect()
    assert len(got) == len(spans)
    for r in got:
        n, start, end = spans[r.league_id, r.season, r.division, r.team]
        assert r.matches == n and r.elo_start == pytest.approx(start, abs=1e-6) and r.elo_end == pytest.approx(end, abs=1e-6)
