"""Comparing the sources of match results with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.sources.results import NATURAL_KEY


def _latest(rows: DataFrame, source: str, *order) -> DataFrame:
    """Match day and score of each match in one source; of several rows the greatest by ``order`` counts."""
    score = F.concat(F.col("home_goals"), F.lit("-"), F.col("away_goals"))
    best = rows.groupBy(*NATURAL_KEY).agg(F.max_by(F.struct(F.col("match_date").alias("date"), score.alias("score")), F.struct(*order)).alias("m"))
    return best.select(*NATURAL_KEY, F.lit(source).alias("source"), "m.*")


def reconcile_sources(store: DataFrame, results: DataFrame, xg: DataFrame) -> DataFrame:
    """Date and score of every match in the store, the result files and the expected-goals feed.

    ``store`` are current matches, ``results`` ingested rows with fetched_at and line_no, and ``xg``
    played feed entries. Names are compared exactly.
    """
    sources = ("store", "results", "xg")
    rows = (_latest(store, "store", "match_date", "match_id")
            .unionByName(_latest(results, "results", "fetched_at", "source_path", "line_no"))
            .unionByName(_latest(xg, "xg", "fetched_at", "doc_id", "kickoff")))
    of = lambda column, source: F.max(F.when(F.col("source") == source, F.col(column))).alias(f"{source}_{column}")
    agree = lambda column: (F.coalesce(F.min(column) == F.max(column), F.lit(True))).alias(f"{column}s_agree")
    return rows.groupBy(*NATURAL_KEY).agg(
        *[of("date", s) for s in sources], *[of("score", s) for s in sources],
        F.count(F.lit(1)).cast("int").alias("sources"), agree("date"), agree("score"),
    ).select("league_id", "season", "home_team", "away_team", *[f"{s}_date" for s in sources],
             *[f"{s}_score" for s in sources], "sources", "dates_agree", "scores_agree")
