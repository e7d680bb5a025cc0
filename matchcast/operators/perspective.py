"""Team rows: each match seen once from the home side and once from the away side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import home_result
from matchcast.sources.results import CURRENT_MATCHES_CTE

# (name, home-side column, away-side column) of the mirrored figures.
MIRRORED = (
    ("team", "home_team", "away_team"),
    ("opponent", "away_team", "home_team"),
    ("gf", "home_goals", "away_goals"),
    ("ga", "away_goals", "home_goals"),
    ("sot", "home_sot", "away_sot"),
    ("sota", "away_sot", "home_sot"),
    ("corners", "home_corners", "away_corners"),
    ("corners_against", "away_corners", "home_corners"),
)

TEAM_ROW_COLUMNS = (
    "match_id", "league_id", "season", "match_date", "team", "opponent", "is_home",
    "gf", "ga", "sot", "sota", "corners", "corners_against", "result",
)

# Team rows as SQL over current matches (a reusable CTE).
TEAM_ROWS_CTE = """team_rows AS (
  SELECT match_id, league_id, season, match_date, home_team AS team, away_team AS opponent,
         1 AS is_home, home_goals AS gf, away_goals AS ga, home_sot AS sot, away_sot AS sota,
         home_corners AS corners, away_corners AS corners_against, hr AS result
  FROM coded
  UNION ALL
  SELECT match_id, league_id, season, match_date, away_team, home_team, 0, away_goals,
         home_goals, away_sot, home_sot, away_corners, home_corners, 2 - hr
  FROM coded
)"""
CODED_CTE = """coded AS (
  SELECT *, CASE WHEN outcome = 'H' THEN 2 WHEN outcome = 'D' THEN 1 WHEN outcome = 'A' THEN 0
                 WHEN home_goals > away_goals THEN 2 WHEN home_goals = away_goals THEN 1
                 WHEN home_goals < away_goals THEN 0 END AS hr
  FROM current_matches
)"""


def team_rows_sql(select: str) -> str:
    """SQL over the stored tables: ``select`` runs against the ``team_rows`` CTE."""
    return f"WITH {CURRENT_MATCHES_CTE}, {CODED_CTE}, {TEAM_ROWS_CTE} {select}"


TEAM_PERSPECTIVE_SQL = team_rows_sql("SELECT * FROM team_rows")


def team_perspective(matches: DataFrame, extra=()) -> DataFrame:
    """Two rows per match, for and against swapped, the away result mirrored (2 - home).

    ``extra`` adds more mirrored figures as (name, home column, away column). One projection
    with ``inline`` emits both rows, so the input is scanned once and nothing shuffles.
    """
    hr = home_result()
    base = ("match_id", "league_id", "season", "match_date")    # outside the two rows: partitioning by them stays known
    pairs = list(MIRRORED) + list(extra)
    home = F.struct(*[F.col(h).alias(n) for n, h, _ in pairs],
                    F.lit(1).alias("is_home"), hr.alias("result"))
    away = F.struct(*[F.col(a).alias(n) for n, _, a in pairs],
                    F.lit(0).alias("is_home"), (F.lit(2) - hr).cast("int").alias("result"))
    rows = matches.select(*base, F.inline(F.array(home, away)))
    names = list(TEAM_ROW_COLUMNS) + [n for n, _, _ in extra]
    return rows.select(*names)
