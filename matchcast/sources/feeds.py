"""Stored JSON feeds: expected goals per match and upcoming fixtures with team lists.

Documents are parsed with declared schemas through ``from_json``; an unreadable document parses
to null and contributes no rows. Scalars are declared as strings because the feeds quote
numbers, and are cast leniently afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.columns import local_matchday
from matchcast.sources.aliases import apply_aliases

# Only the fields the jobs read are declared, so the parser materialises nothing else.
_SIDE = T.StructType([T.StructField("title", T.StringType())])
_PAIR = T.StructType([T.StructField("h", T.StringType()), T.StructField("a", T.StringType())])
XG_DOCUMENT = T.StructType([
    T.StructField("dates", T.ArrayType(T.StructType([
        T.StructField("isResult", T.StringType()),
        T.StructField("h", _SIDE),
        T.StructField("a", _SIDE),
        T.StructField("goals", _PAIR),
        T.StructField("xG", _PAIR),
        T.StructField("datetime", T.StringType()),
    ]))),
])

FIXTURE_LIST = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("kickoff_time", T.StringType()),
    T.StructField("team_h", T.StringType()),
    T.StructField("team_a", T.StringType()),
    T.StructField("finished", T.StringType()),
]))
TEAM_LIST = T.StructType([
    T.StructField("teams", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
    ]))),
])

_PERMISSIVE = {"mode": "PERMISSIVE"}


def xg_entries(xg_feed: DataFrame) -> DataFrame:
    """Every entry of every readable xG document, with its document's keys."""
    doc = xg_feed.select(
        "doc_id", "league_id", "fetched_at",
        F.from_json("body", XG_DOCUMENT, _PERMISSIVE).alias("doc"),
    )
    return doc.select(
        "doc_id", "league_id", "fetched_at", F.explode("doc.dates").alias("e")
    )


def xg_spellings(xg_feed: DataFrame) -> DataFrame:
    """(league_id, spelling) of every trimmed team title in the xG documents."""
    e = xg_entries(xg_feed)
    return (
        e.select("league_id", F.trim("e.h.title").alias("spelling"))
        .union(e.select("league_id", F.trim("e.a.title").alias("spelling")))
        .filter(F.col("spelling").isNotNull())
        .distinct()
    )


def ingest_xg_feed(xg_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per played match in the xG documents: local match day, canonical names, xG.

    A match fetched in several documents comes from the latest fetch, then the greatest doc_id.
    """
    e = xg_entries(xg_feed).filter(F.lower(F.trim("e.isResult")) == "true")
    rows = e.select(
        "doc_id", "league_id", "fetched_at",
        local_matchday(F.try_to_timestamp("e.datetime", F.lit("yyyy-MM-dd HH:mm:ss"))).alias("date"),
        F.trim("e.h.title").alias("home_team"),
        F.trim("e.a.title").alias("away_team"),
        F.trim("e.xG.h").try_cast("double").alias("xg_home"),
        F.trim("e.xG.a").try_cast("double").alias("xg_away"),
    )
    rows = apply_aliases(rows, aliases, "xg", ["home_team", "away_team"])
    key = ["league_id", "date", "home_team", "away_team"]
    best = rows.groupBy(*key).agg(
        F.max(F.struct("fetched_at", "doc_id", "xg_home", "xg_away")).alias("b")
    )
    return best.select(*key, F.col("b.xg_home").alias("xg_home"), F.col("b.xg_away").alias("xg_away"))


def xg_scores(xg_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Season, match day, names and goals of every played match entry, with its document's keys."""
    seasons = xg_feed.select("doc_id", "season_year")
    rows = xg_entries(xg_feed).filter(F.lower(F.trim("e.isResult")) == "true").join(seasons, "doc_id").select(
        "doc_id", "league_id", "fetched_at",
        F.format_string("%d-%02d", F.col("season_year"), (F.col("season_year") + 1) % 100).alias("season"),
        F.try_to_timestamp("e.datetime", F.lit("yyyy-MM-dd HH:mm:ss")).alias("kickoff"),
        F.trim("e.h.title").alias("home_team"), F.trim("e.a.title").alias("away_team"),
        F.trim("e.goals.h").try_cast("int").alias("home_goals"), F.trim("e.goals.a").try_cast("int").alias("away_goals"))
    return apply_aliases(rows, aliases, "xg", ["home_team", "away_team"]).withColumn("match_date", local_matchday("kickoff"))


def _parsed_fixture_feed(fixture_feed: DataFrame) -> DataFrame:
    return fixture_feed.select(
        "feed_id", "league_id", "fetched_at",
        F.from_json("fixtures_json", FIXTURE_LIST, _PERMISSIVE).alias("fixtures"),
        F.from_json("teams_json", TEAM_LIST, _PERMISSIVE).alias("team_doc"),
    )


def fixture_spellings(fixture_feed: DataFrame) -> DataFrame:
    """(league_id, spelling) of every trimmed team name in the team lists."""
    teams = fixture_feed.select(
        "league_id", F.from_json("teams_json", TEAM_LIST, _PERMISSIVE).alias("d")
    ).select("league_id", F.explode("d.teams").alias("t"))
    return (
        teams.select("league_id", F.trim("t.name").alias("spelling"))
        .filter(F.col("spelling").isNotNull())
        .distinct()
    )


def _team_name(teams, team_id):
    match = F.filter(teams, lambda t: t["id"].try_cast("long") == team_id)
    return F.try_element_at(match, F.lit(1))["name"]


def ingest_fixture_feed(fixture_feed: DataFrame, aliases: DataFrame, scheduled: bool = True) -> DataFrame:
    """Upcoming fixtures with kickoff time and canonical names, one row per kept entry.

    Team ids resolve against the same feed's team list inside the row, so no join is needed.
    Entries with an id missing from the team list are skipped, and those without a kickoff time
    unless ``scheduled`` is off.
    """
    parsed = _parsed_fixture_feed(fixture_feed).filter(
        F.col("fixtures").isNotNull() & F.col("team_doc").isNotNull()
    )
    entries = parsed.select(
        "feed_id", "league_id", F.col("team_doc.teams").alias("teams"),
        F.explode("fixtures").alias("f"),
    )
    kickoff_text = F.trim("f.kickoff_time")
    if scheduled:
        entries = entries.filter(kickoff_text.isNotNull() & (kickoff_text != ""))
    rows = entries.select(
        "feed_id", "league_id",
        F.col("f.id").try_cast("long").alias("fixture_id"),
        F.col("f.event").try_cast("int").alias("round"),
        kickoff_text.try_cast("timestamp").alias("kickoff"),
        F.trim(_team_name(F.col("teams"), F.col("f.team_h").try_cast("long"))).alias("home_team"),
        F.trim(_team_name(F.col("teams"), F.col("f.team_a").try_cast("long"))).alias("away_team"),
        F.coalesce(F.exists("teams", lambda t: t["id"].try_cast("long") == F.col("f.team_h").try_cast("long")), F.lit(False)).alias("h_ok"),
        F.coalesce(F.exists("teams", lambda t: t["id"].try_cast("long") == F.col("f.team_a").try_cast("long")), F.lit(False)).alias("a_ok"),
    ).filter("h_ok AND a_ok").drop("h_ok", "a_ok")
    return apply_aliases(rows, aliases, "fixtures", ["home_team", "away_team"]).select(
        "feed_id", "league_id", "fixture_id", "round", "kickoff", "home_team", "away_team"
    )


def feed_teams(fixture_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct canonical names in the team list of each feed."""
    teams = _parsed_fixture_feed(fixture_feed).select("feed_id", "league_id", F.explode("team_doc.teams").alias("t")).select(
        "feed_id", "league_id", F.trim("t.name").alias("team")).filter("team is not null")
    return apply_aliases(teams, aliases, "fixtures", ["team"]).select("feed_id", "league_id", "team").distinct()
