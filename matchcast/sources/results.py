"""The match result store: current state, season CSV ingest and merging of fresh results.

The store receives one row per delivery of a played match. Deliveries repeat and are corrected
later, so every consumer starts from :func:`current_matches`, which keeps the latest delivery of
each match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import parse_match_date, season_from_path_code
from matchcast.sources.aliases import apply_aliases

CURRENT_COLUMNS = (
    "match_id", "league_id", "season", "match_date", "home_team", "away_team",
    "home_goals", "away_goals", "outcome", "home_shots", "away_shots", "home_sot", "away_sot",
    "home_corners", "away_corners", "odds_home", "odds_draw", "odds_away", "loaded_at",
)

# The latest delivery of every match, as SQL over the delivery table (a reusable CTE).
CURRENT_MATCHES_CTE = """current_matches AS (
  SELECT match_id, league_id, season, match_date, home_team, away_team, home_goals, away_goals,
         outcome, home_shots, away_shots, home_sot, away_sot, home_corners, away_corners,
         odds_home, odds_draw, odds_away, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) AS rn
        FROM match_results) d
  WHERE rn = 1
)"""

CURRENT_MATCHES_SQL = f"WITH {CURRENT_MATCHES_CTE} SELECT * FROM current_matches"


def current_matches(deliveries: DataFrame, with_deliveries: bool = False, columns=CURRENT_COLUMNS) -> DataFrame:
    """One row per ``match_id``: the delivery with the greatest ``loaded_at``.

    A hash aggregate of ``max(struct(loaded_at, ...))`` combines map-side, so repeated
    deliveries collapse before the shuffle; rows tied on ``loaded_at`` are identical copies.
    ``with_deliveries`` adds how many deliveries each match had. ``columns`` limits what is moved:
    an aggregate of whole rows cannot leave out unread columns by itself.
    """
    rest = [c for c in CURRENT_COLUMNS if c in columns and c not in ("match_id", "loaded_at")]
    aggs = [F.max(F.struct("loaded_at", *rest)).alias("d")]
    if with_deliveries:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    latest = deliveries.groupBy("match_id").agg(*aggs)
    return latest.select("match_id", *[F.col(f"d.{c}").alias(c) for c in rest],
                         F.col("d.loaded_at").alias("loaded_at"),
                         *(["deliveries"] if with_deliveries else []))


# Source columns of a season CSV and the canonical names and types they become.
CSV_FIELDS = (
    ("FTHG", "home_goals", "int"), ("FTAG", "away_goals", "int"), ("FTR", "outcome", "string"),
    ("HS", "home_shots", "int"), ("AS", "away_shots", "int"), ("HST", "home_sot", "int"),
    ("AST", "away_sot", "int"), ("HC", "home_corners", "int"), ("AC", "away_corners", "int"),
    ("B365H", "odds_home", "double"), ("B365D", "odds_draw", "double"),
    ("B365A", "odds_away", "double"),
)


def _csv_lines(result_files: DataFrame) -> DataFrame:
    """Every non-empty line of every stored CSV body, numbered, with the file's header."""
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    lines = result_files.select(
        "path", "fetched_at", F.split(body, r"\r?\n").alias("lines")
    ).select(
        "path", "fetched_at",
        F.split(F.element_at("lines", 1), ",").alias("header"),
        F.posexplode(F.slice("lines", 2, 1 << 30)).alias("line_no", "line"),
    )
    return lines.filter(F.length("line") > 0).withColumn("fields", F.split("line", ","))


def _field(name: str):
    pos = F.array_position("header", name).cast("int")
    return F.when(pos > 0, F.try_element_at("fields", pos))


def _typed(src: str, typ: str):
    raw = F.trim(_field(src))
    if typ == "string":
        return F.when(raw != "", raw)
    return raw.try_cast(typ)


def parse_result_lines(result_files: DataFrame) -> DataFrame:
    """All data lines bound by their own file's header, before dropping team-less lines."""
    lines = _csv_lines(result_files)
    code = F.regexp_extract("path", r"/(\d{4})\.csv$", 1)
    out = lines.select(
        F.col("path").alias("source_path"),
        "fetched_at",
        "line_no",
        F.regexp_extract("path", r"results/(\d+)/", 1).cast("long").alias("league_id"),
        season_from_path_code(code).alias("season"),
        parse_match_date(_field("Date")).alias("match_date"),
        F.trim(_field("HomeTeam")).alias("home_team"),
        F.trim(_field("AwayTeam")).alias("away_team"),
        *[_typed(src, typ).alias(dst) for src, dst, typ in CSV_FIELDS],
    )
    return out.withColumn(
        "kept",
        F.coalesce((F.length("home_team") > 0) & (F.length("away_team") > 0), F.lit(False)),
    )


INGEST_COLUMNS = (
    "source_path", "league_id", "season", "match_date", "home_team", "away_team",
    "home_goals", "away_goals", "outcome", "home_shots", "away_shots", "home_sot", "away_sot",
    "home_corners", "away_corners", "odds_home", "odds_draw", "odds_away",
)


def ingest_results(result_files: DataFrame, aliases: DataFrame, keep_order: bool = False) -> DataFrame:
    """Canonical typed match rows from stored season CSV files.

    Lines without both team names are skipped; team names are trimmed and mapped through the
    ``results`` aliases. ``keep_order`` also returns ``fetched_at`` and ``line_no`` for merging.
    """
    lines = parse_result_lines(result_files).filter("kept")
    lines = apply_aliases(lines, aliases, "results", ["home_team", "away_team"])
    cols = list(INGEST_COLUMNS) + (["fetched_at", "line_no"] if keep_order else [])
    return lines.select(*cols)


def ingest_line_counts(result_files: DataFrame) -> DataFrame:
    """Kept and skipped data lines per stored file."""
    return parse_result_lines(result_files).groupBy("source_path").agg(
        F.count_if("kept").alias("kept_lines"), F.count_if(~F.col("kept")).alias("skipped_lines")
    )


MERGED_VALUES = (
    "match_date", "home_goals", "away_goals", "outcome", "home_shots", "away_shots",
    "home_sot", "away_sot", "home_corners", "away_corners", "odds_home", "odds_draw", "odds_away",
)
NATURAL_KEY = ("league_id", "season", "home_team", "away_team")


def upsert_results(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ingested rows (with ``fetched_at`` and ``line_no``) into the current store.

    Among updates of one natural key the latest file wins, then the later line. A matched
    store row takes every non-null update value; unmatched updates are inserted without a
    ``match_id``. The merge is idempotent.
    """
    latest = updates.groupBy(*NATURAL_KEY).agg(
        F.max(F.struct("fetched_at", "line_no", *MERGED_VALUES)).alias("u")
    ).select(*NATURAL_KEY, *[F.col(f"u.{c}").alias(f"u_{c}") for c in MERGED_VALUES],
             F.lit(True).alias("has_update"))
    s = store.withColumn("in_store", F.lit(True))
    joined = s.join(latest, list(NATURAL_KEY), "full_outer")
    origin = (
        F.when(F.col("in_store") & F.col("has_update"), F.lit("updated"))
        .when(F.col("in_store"), F.lit("store"))
        .otherwise(F.lit("inserted"))
    )
    values = [
        F.when(F.col("in_store").isNull(), F.col(f"u_{c}"))
        .otherwise(F.coalesce(F.col(f"u_{c}"), F.col(c))).alias(c)
        for c in MERGED_VALUES
    ]
    out = joined.select("match_id", *NATURAL_KEY, *values, "loaded_at", origin.alias("origin"))
    return out.select("match_id", "league_id", "season", "match_date", "home_team", "away_team",
                      *[c for c in MERGED_VALUES if c != "match_date"], "loaded_at", "origin")
