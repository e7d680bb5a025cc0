"""Upcoming fixtures and, where a league's feed is empty, its latest played round."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.columns import date_label, day_label, time_label

PAST_TIME = "—"


def next_fixtures(fixtures: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest feed fixtures per league with weekday, date and time labels (UTC)."""
    w = Window.partitionBy("league_id").orderBy(
        F.col("kickoff").asc_nulls_last(), F.col("feed_id"), F.col("fixture_id")
    )
    top = fixtures.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return top.select(
        "league_id", F.col("position").cast("int").alias("position"), "kickoff",
        day_label("kickoff").alias("day"), date_label("kickoff").alias("date"),
        time_label("kickoff").alias("time"), "home_team", "away_team",
        F.lit(False).alias("is_past"),
    )


def latest_round(matches: DataFrame, n: int = 10, days: int = 4) -> DataFrame:
    """Up to ``n`` matches from the last ``days`` days of each league's data, oldest first."""
    last = matches.groupBy("league_id").agg(F.max("match_date").alias("last"))
    recent = matches.join(last, "league_id").filter(
        F.col("match_date") >= F.date_sub("last", days)
    )
    desc = Window.partitionBy("league_id").orderBy(F.col("match_date").desc(),
                                                   F.col("match_id").desc())
    top = recent.withColumn("rk", F.row_number().over(desc)).filter(F.col("rk") <= n)
    asc = Window.partitionBy("league_id").orderBy("match_date", "match_id")
    return top.select(
        "league_id", F.row_number().over(asc).cast("int").alias("position"), "match_id",
        day_label("match_date").alias("day"), date_label("match_date").alias("date"),
        F.lit(PAST_TIME).alias("time"), "home_team", "away_team", F.lit(True).alias("is_past"),
    )


SCHEDULE_COLUMNS = ("league_id", "position", "day", "date", "time", "home_team", "away_team",
                    "is_past")


def schedule(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Next fixtures per league, or the latest round where the feed has none."""
    upcoming = next_fixtures(fixtures).select(*SCHEDULE_COLUMNS)
    past = latest_round(matches).join(upcoming.select("league_id").distinct(), "league_id",
                                      "left_anti").select(*SCHEDULE_COLUMNS)
    return upcoming.unionByName(past)
