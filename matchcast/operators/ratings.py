"""Sequential Elo ratings per league.

Ratings depend on the order of matches, so they are not a window function. Spark deals the matches
by league and sorts each partition; one pass over the sorted rows rates them, holding only the
current league's ratings. The same pass serves leagues of every size.

Whenever the season label changes from one match to the next, every known rating moves a quarter of
the way to the mean. A rating is brought forward when its team plays again: it is moved once per
change of label since its last match, which comes to the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.columns import home_result
from matchcast.session import cut_lineage, store_dealt

START = 1400.0
MEAN = 1500.0
REGRESSION = 0.25
K = 20.0
HOME_EDGE = 60.0
SCALE = 400.0

_KEPT = ["match_id", "league_id", "match_date", "home_team", "away_team"]
_RATED = ["elo_home_pre", "elo_away_pre", "elo_home_post", "elo_away_post"]
_FOUND = ("elo_home_pre", "elo_away_pre", "elo_gain")


class LeagueTable:
    """Ratings of one league while its matches go by in order."""

    def __init__(self):
        self.ratings: dict[str, tuple[float, int]] = {}   # rating, and the label changes it includes
        self.season, self.changes = None, 0

    def enter_season(self, season: str) -> None:
        if self.season is not None and season != self.season:
            self.changes += 1
        self.season = season

    def rating(self, team: str) -> float:
        value, included = self.ratings.get(team, (START, self.changes))
        return MEAN + (value - MEAN) * (1 - REGRESSION) ** (self.changes - included)

    def play(self, home: str, away: str, result: float) -> tuple[float, float, float]:
        """Ratings of both sides before a match, and what the home side gains and the away side
        loses by it: nothing without a result."""
        h, a = self.rating(home), self.rating(away)
        gain = 0.0
        if result is not None:
            gain = K * (result / 2 - 1 / (1 + 10 ** ((a - h - HOME_EDGE) / SCALE)))
        self.ratings[home], self.ratings[away] = (h + gain, self.changes), (a - gain, self.changes)
        return h, a, gain


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    league, table = None, LeagueTable()
    for batch in batches:
        rated = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("league_id", "season", "home_team", "away_team", "elo_result"))):
            if row[0] != league:
                league, table = row[0], LeagueTable()
            table.enter_season(row[1])
            rated.append(table.play(*row[2:]))
        found = [pa.array(c, pa.float64()) for c in zip(*rated)] or [pa.array([], pa.float64())] * len(_FOUND)
        yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *_FOUND])


def rated_matches(matches: DataFrame, tasks: int | None = None) -> DataFrame:
    """The matches, all columns, with each side's rating before and after; stored once, so that
    whatever needs both does not have to join them.

    ``tasks`` says that the matches are dealt by league to so many tasks already; they stay so.
    """
    dealt = matches.repartition("league_id") if tasks is None else matches
    ordered = dealt.withColumn("elo_result", home_result().cast("double")).sortWithinPartitions(
        "league_id", "match_date", "match_id")
    schema = T.StructType([*ordered.schema.fields, *[T.StructField(c, T.DoubleType()) for c in _FOUND]])
    rated = ordered.mapInArrow(_rate, schema).drop("elo_result")
    stored = cut_lineage(rated) if tasks is None else store_dealt(rated, tasks, "league_id")
    return stored.withColumns({
        "elo_home_post": F.col("elo_home_pre") + F.col("elo_gain"),
        "elo_away_post": F.col("elo_away_pre") - F.col("elo_gain"),
    }).drop("elo_gain")


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Each side's rating before and after every match, per league.

    ``matches`` are current matches. Output: match_id, league_id, match_date, home_team,
    away_team, elo_home_pre, elo_away_pre, elo_home_post and elo_away_post.
    """
    needed = matches.select(*_KEPT, "season", "home_goals", "away_goals", "outcome")
    return rated_matches(needed).select(*_KEPT, *_RATED)


def elo_by_division(matches: DataFrame) -> DataFrame:
    """Each team's rating at the start and end of every season, ranked within its division.

    All divisions of a league share one pool, so teams keep their rating when they change division.
    ``matches`` have a division and no outcome letter; the goals decide.
    """
    rated = elo_ratings(matches.withColumn("outcome", F.lit(None).cast("string"))).join(
        matches.select("match_id", "season", "division"), "match_id")
    side = lambda at: F.struct(F.col(f"{at}_team").alias("team"), F.col(f"elo_{at}_pre").alias("before"), F.col(f"elo_{at}_post").alias("after"))
    when = F.struct("match_date", "match_id")
    seasons = rated.select("league_id", "season", "division", "match_date", "match_id", F.inline(F.array(side("home"), side("away")))).groupBy(
        "league_id", "season", "division", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.min_by("before", when).alias("elo_start"), F.max_by("after", when).alias("elo_end"))
    rank = Window.partitionBy("league_id", "season", "division").orderBy(F.round("elo_end", 6).desc(), "team")
    return seasons.withColumn("position", F.row_number().over(rank))
