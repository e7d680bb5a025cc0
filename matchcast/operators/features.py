"""The pre-match feature table that the outcome models consume.

``build_features`` composes Elo ratings, the expected-goals join, team rows, trailing form and
the opponent copies. Leagues are dealt to the tasks whole: one shuffle of their matches serves the
join and the ratings and, for leagues of ordinary size, the form windows and the opponent copies. The team rows of larger leagues
are shuffled by team for the windows and by match for the copies, so that no task gets such a league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.form import (TEAM, THREE_MATCH_MEASURES, sot_ratio, with_opponent_copies,
                                     with_team_form)
from matchcast.operators.perspective import team_perspective
from matchcast.operators.ratings import rated_matches
from matchcast.session import store_dealt, tasks_for

# Columns of current matches that the features read.
MATCH_INPUTS = ("match_id", "league_id", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals",
                "outcome", "home_sot", "away_sot", "home_corners", "away_corners")

WHOLE_LEAGUE = 50_000   # matches of a league that one task takes at most

# The 21 model inputs, in the order the models and drift checks use.
MODEL_INPUTS = (
    "is_home", "days_rest", "gf_avg5", "ga_avg5", "sot_avg5", "sota_avg5", "form5", "form20",
    "opp_gf_avg5", "opp_ga_avg5", "opp_sot_avg5", "opp_sota_avg5", "opp_form5", "opp_form20",
    "h2h_record", "elo_diff", "venue_form5", "opp_venue_form5", "sot_ratio5", "opp_sot_ratio5",
    "rest_diff",
)

# Form columns copied from the opponent's row of the same match.
OPPONENT_COPIES = (
    "gf_avg5", "ga_avg5", "sot_avg5", "sota_avg5", "corners_avg5", "corners_against_avg5",
    "form5", "form20", "form_ewm", "venue_form5", "sot_ratio5", "xg_avg5", "xga_avg5",
    "xg_diff5", "xg_overperf5", "days_rest",
)

FEATURE_COLUMNS = (
    "match_id", "league_id", "season", "match_date", "team", "opponent", "is_home", "result",
    "elo", "opp_elo", "elo_post", "elo_diff", "days_rest", "rest_diff", "gf_avg5", "ga_avg5",
    "sot_avg5", "sota_avg5", "corners_avg5", "corners_against_avg5", "form5", "form20",
    "form_ewm", "venue_form5", "sot_ratio5", "xg_avg5", "xga_avg5", "xg_diff5", "xg_overperf5",
    "h2h_record", *[f"opp_{c}" for c in OPPONENT_COPIES],
)

# xG of current matches as SQL over current matches and the ingested xG rows.
ATTACH_XG_SQL = """
SELECT m.match_id, m.league_id, x.xg_home, x.xg_away
FROM current_matches m LEFT JOIN xg x
  ON m.league_id = x.league_id AND m.match_date = x.date
 AND m.home_team = x.home_team AND m.away_team = x.away_team
"""


def attach_xg(matches: DataFrame, xg: DataFrame | None) -> DataFrame:
    """Left join each match to its xG row on (league, day, home, away); null without a row."""
    if xg is None:
        return matches.withColumns({"xg_home": F.lit(None).cast("double"),
                                    "xg_away": F.lit(None).cast("double")})
    x = xg.select("league_id", F.col("date").alias("match_date"), "home_team", "away_team",
                  "xg_home", "xg_away")
    return matches.join(x, ["league_id", "match_date", "home_team", "away_team"], "left")


def attach_xg_by_league(matches: DataFrame, xg: DataFrame | None, tasks: int) -> DataFrame:
    """``attach_xg`` that leaves each league in one of ``tasks``, where a join would deal the matches by its own key.

    xG rows travel along with the matches and meet them in a window; they are unique by that key.
    """
    if xg is None:
        return attach_xg(matches.repartition(tasks, "league_id"), None)
    key = ["league_id", "match_date", "home_team", "away_team"]
    known = xg.withColumnRenamed("date", "match_date").select(*key, "xg_home", "xg_away").na.drop(subset=key)
    both = matches.withColumn("__match", F.lit(True)).unionByName(known, allowMissingColumns=True).repartition(tasks, "league_id")
    found = F.max(F.struct("xg_home", "xg_away")).over(Window.partitionBy(*key))
    return both.withColumn("__xg", found).filter("__match").select(
        *matches.columns, F.col("__xg.xg_home").alias("xg_home"), F.col("__xg.xg_away").alias("xg_away"))


def team_rows_with_xg(matches: DataFrame, xg: DataFrame | None) -> DataFrame:
    """Team rows carrying the match's xG for and against."""
    return team_perspective(
        attach_xg(matches, xg), extra=(("xg", "xg_home", "xg_away"), ("xga", "xg_away", "xg_home"))
    )


def feature_differences(rows: DataFrame) -> DataFrame:
    """xG balance and finishing over expectation from the five-match means."""
    return rows.withColumns({
        "xg_diff5": F.col("xg_avg5") - F.col("xga_avg5"),
        "xg_overperf5": F.col("gf_avg5") - F.col("xg_avg5"),
    })


# Three-match means, draw features and their opponent copies for alternative input sets.
EXTRA_COLUMNS = ("gf_avg3", "ga_avg3", "sot_avg3", "sota_avg3", "form3", "draw_rate3",
                 "last_draw", "opp_gf_avg3", "opp_ga_avg3", "opp_sot_avg3", "opp_sota_avg3",
                 "opp_form3")


def build_features(matches: DataFrame, xg: DataFrame | None, elo: DataFrame | None = None,
                   keep_margin: bool = False, extra: bool = False, whole_league: int = WHOLE_LEAGUE) -> DataFrame:
    """Every team's leakage-free pre-match feature row for every match.

    ``matches`` are current matches and ``xg`` the ingested xG rows. Every feature reads only
    matches strictly earlier in the team's order; leagues never mix. ``extra`` adds the
    three-match means and draw features used by alternative input sets.
    """
    matches = matches.select(*MATCH_INPUTS)
    tasks = tasks_for(matches.sparkSession, matches.count())
    if elo is None:
        rated = rated_matches(attach_xg_by_league(matches, xg, tasks), tasks)
    else:
        known = matches.join(elo.select("match_id", "elo_home_pre", "elo_away_pre", "elo_home_post", "elo_away_post"), "match_id", "left")
        rated = store_dealt(attach_xg_by_league(known, xg, tasks), tasks, "league_id")
    sizes = rated.groupBy("league_id").agg(F.count(F.lit(1)).alias("n"))
    large = [r.league_id for r in sizes.filter(F.col("n") > whole_league).collect()]
    if not large:
        return _features(rated, tasks, True, keep_margin, extra)
    in_large = F.col("league_id").isin(large)
    return _features(rated.filter(~in_large), tasks, True, keep_margin, extra).unionByName(
        _features(rated.filter(in_large), tasks, False, keep_margin, extra))


def _features(matches: DataFrame, tasks: int, whole: bool, keep_margin: bool, extra: bool) -> DataFrame:
    """Feature rows of rated matches with xG; ``whole`` leaves each league in the task that has it."""
    rows = team_perspective(matches, extra=(
        ("xg", "xg_home", "xg_away"), ("xga", "xg_away", "xg_home"),
        ("elo", "elo_home_pre", "elo_away_pre"), ("opp_elo", "elo_away_pre", "elo_home_pre"),
        ("elo_post", "elo_home_post", "elo_away_post"),
    ))
    rows = with_team_form(rows if whole else rows.repartition(tasks, *TEAM), extra=extra)
    rows = feature_differences(rows).withColumn("sot_ratio5", sot_ratio())
    copies = OPPONENT_COPIES + (tuple(n for _, n in THREE_MATCH_MEASURES) if extra else ())
    rows = with_opponent_copies(rows, copies, ("league_id", "match_id") if whole else ("match_id",))
    rows = rows.withColumns({
        "elo_diff": F.col("elo") - F.col("opp_elo"),
        "rest_diff": (F.col("days_rest") - F.col("opp_days_rest")).cast("int"),
    })
    cols = list(FEATURE_COLUMNS) + (list(EXTRA_COLUMNS) if extra else [])
    if keep_margin:
        rows = rows.withColumn("xg_margin", F.col("xg") - F.col("xga"))
        cols += ["xg", "xga", "xg_margin"]
    return rows.select(*cols)


def complete_rows(features: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """Rows whose model inputs and result are all present."""
    return features.na.drop(subset=[*inputs, "result"])
