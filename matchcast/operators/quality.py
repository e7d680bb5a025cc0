"""Table checks on the match data, each returning (check, observed, violations, passed) rows,
and coverage profiles per league and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.columns import home_result, round_half_away

REQUIRED_COLUMNS = (
    "match_date", "season", "home_team", "away_team", "home_goals", "away_goals", "outcome",
    "home_shots", "away_shots", "home_sot", "away_sot", "home_corners", "away_corners",
    "odds_home", "odds_draw", "odds_away",
)


def _rows(agg: DataFrame, checks, observed_type: str) -> DataFrame:
    """Turn per-league aggregate columns into one row per check."""
    return agg.select("league_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), obs.cast(observed_type).alias("observed"),
                 vio.cast("long").alias("violations"), passed.alias("passed"))
        for name, obs, vio, passed in checks
    ])))


def previous_in_order(df: DataFrame, group: str, order: str, value: str,
                      chunk_bits: int = 16) -> DataFrame:
    """Add ``prev_<value>``: the value of the previous row by ``order`` within ``group``.

    Rows are cut into chunks of ``order`` values so that no window holds a whole group; the
    first row of each chunk takes the last value of the closest earlier chunk.
    """
    c = df.withColumn("chunk", F.shiftright(F.col(order), chunk_bits))
    w = Window.partitionBy(group, "chunk").orderBy(order)
    c = c.withColumn(f"prev_{value}", F.lag(value).over(w))
    last = c.groupBy(group, "chunk").agg(F.max_by(value, order).alias("last_value"))
    lw = Window.partitionBy(group).orderBy("chunk")
    carry = last.withColumn("carry", F.lag("last_value").over(lw)).select(group, "chunk", "carry")
    out = c.join(carry, [group, "chunk"], "left")
    return out.withColumn(f"prev_{value}", F.coalesce(F.col(f"prev_{value}"), F.col("carry"))
                          ).drop("chunk", "carry")


def check_schema_and_dates(matches: DataFrame, stored_columns=None, min_year: int = 2015) -> DataFrame:
    """Required columns present, dates non-decreasing in id order, no year before ``min_year``.

    ``stored_columns`` are those of the stored table, where ``matches`` are a selection of it.
    """
    present = sum(1 for c in REQUIRED_COLUMNS if c in (stored_columns or matches.columns))
    m = previous_in_order(matches.select("league_id", "match_id", "match_date"),
                          "league_id", "match_id", "match_date")
    agg = m.groupBy("league_id").agg(
        F.count(F.when(F.col("match_date") < F.col("prev_match_date"), 1)).alias("unsorted"),
        F.min(F.year("match_date")).alias("min_year"),
        F.count(F.when(F.col("match_date").isNull() | (F.year("match_date") < min_year), 1))
        .alias("early"),
    )
    missing = len(REQUIRED_COLUMNS) - present
    return _rows(agg, [
        ("required_columns", F.lit(present), F.lit(missing), F.lit(missing == 0)),
        ("dates_sorted", F.col("unsorted"), F.col("unsorted"), F.col("unsorted") == 0),
        ("min_year", F.col("min_year"), F.col("early"), F.col("early") == 0),
    ], "double")


def check_results(matches: DataFrame) -> DataFrame:
    """Outcome letters valid, goals not negative, outcome agreeing with the goals."""
    hg, ag, o = F.col("home_goals"), F.col("away_goals"), F.col("outcome")
    implied = F.when(hg > ag, "H").when(hg == ag, "D").when(hg < ag, "A")
    agg = matches.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.coalesce(o.isin("H", "D", "A"), F.lit(False)), 1)).alias("bad_letter"),
        F.count(F.when(hg.isNull() | ag.isNull() | (hg < 0) | (ag < 0), 1)).alias("bad_goals"),
        F.count(F.when(~F.coalesce(o == implied, F.lit(False)), 1)).alias("disagree"),
    )
    return _rows(agg, [
        (name, F.col("n"), F.col(v), F.col(v) == 0)
        for name, v in (("outcome_valid", "bad_letter"), ("goals_non_negative", "bad_goals"),
                        ("outcome_matches_goals", "disagree"))
    ], "long")


def check_season_completeness(matches: DataFrame, min_rows: int = 4000,
                              season_size: int = 380) -> DataFrame:
    """Enough matches per league and the expected count in every season but the latest."""
    per_season = matches.groupBy("league_id", "season").agg(F.count(F.lit(1)).alias("n"))
    latest = per_season.groupBy("league_id").agg(F.max("season").alias("latest"),
                                                  F.sum("n").alias("total"))
    total = latest.select(
        "league_id", F.lit("min_rows").alias("check"), F.col("total").cast("long").alias("observed"),
        (F.col("total") < min_rows).cast("long").alias("violations"),
    )
    seasons = per_season.join(latest, "league_id").filter(F.col("season") != F.col("latest"))
    sizes = seasons.select(
        "league_id", F.concat(F.lit("season_size:"), F.col("season")).alias("check"),
        F.col("n").cast("long").alias("observed"),
        (F.col("n") != season_size).cast("long").alias("violations"),
    )
    out = total.unionByName(sizes)
    return out.withColumn("passed", F.col("violations") == 0)


def check_odds(matches: DataFrame, min_coverage: float = 0.95) -> DataFrame:
    """Prices of complete triples exceed 1; enough matches carry a complete triple."""
    oh, od, oa = F.col("odds_home"), F.col("odds_draw"), F.col("odds_away")
    full = oh.isNotNull() & od.isNotNull() & oa.isNotNull()
    agg = matches.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(full, 1)).alias("full"),
        F.count(F.when(full & ((oh <= 1) | (od <= 1) | (oa <= 1)), 1)).alias("low"),
    )
    cov = F.col("full") / F.col("n")
    return _rows(agg, [
        ("prices_above_one", F.col("full"), F.col("low"), F.col("low") == 0),
        ("triple_coverage", cov, F.col("n") - F.col("full"), cov > min_coverage),
    ], "double")


def check_xg_coverage(with_xg: DataFrame, min_coverage: float = 0.98) -> DataFrame:
    """xG not negative and enough current matches finding their xG row."""
    joined = F.col("xg_home").isNotNull()
    agg = with_xg.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(joined, 1)).alias("joined"),
        F.count(F.when(joined & ((F.col("xg_home") < 0) | (F.col("xg_away") < 0)), 1))
        .alias("negative"),
    )
    cov = F.col("joined") / F.col("n")
    return _rows(agg, [
        ("xg_non_negative", F.col("joined"), F.col("negative"), F.col("negative") == 0),
        ("xg_join_coverage", cov, F.col("n") - F.col("joined"), cov > min_coverage),
    ], "double")


def team_name_mismatches(matches: DataFrame) -> DataFrame:
    """Names that occur only as home team or only as away team within a league."""
    home = matches.select("league_id", F.col("home_team").alias("team")).distinct()
    away = matches.select("league_id", F.col("away_team").alias("team")).distinct()
    return (
        home.join(away, ["league_id", "team"], "left_anti").withColumn("side", F.lit("home_only"))
        .unionByName(away.join(home, ["league_id", "team"], "left_anti")
                     .withColumn("side", F.lit("away_only")))
    )


def coverage_counts(with_xg: DataFrame) -> DataFrame:
    """Matches, teams, date range and non-null counts per league and season.

    ``with_xg`` are current matches with ``xg_home`` and the ``deliveries`` count of each match.
    """
    full = (F.col("odds_home").isNotNull() & F.col("odds_draw").isNotNull()
            & F.col("odds_away").isNotNull())
    return with_xg.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.size(F.array_union(F.collect_set("home_team"), F.collect_set("away_team")))
        .cast("long").alias("teams"),
        F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"),
        F.count("home_shots").alias("with_shots"),
        F.count(F.when(full, 1)).alias("with_odds"),
        F.count("xg_home").alias("with_xg"),
        F.sum("deliveries").cast("long").alias("deliveries"),
    )


def class_distribution(matches: DataFrame) -> DataFrame:
    """Share of home wins, draws and away wins per league, zero classes included."""
    hr = home_result()
    agg = matches.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(hr == k, 1)).alias(f"c{k}") for k in (2, 1, 0)],
    )
    rows = agg.select("league_id", "total", F.inline(F.array(*[
        F.struct(F.lit(letter).alias("outcome"), F.col(f"c{k}").cast("long").alias("matches"))
        for letter, k in (("H", 2), ("D", 1), ("A", 0))
    ])))
    return rows.select("league_id", "outcome", "matches",
                       round_half_away(F.col("matches") * 100.0 / F.col("total"), 1).alias("pct"))


def team_universe(matches: DataFrame) -> DataFrame:
    """Every team per league with a dense index in name order and its season span."""
    sides = matches.select("league_id", "season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team")), F.struct(F.col("away_team").alias("team"))
    )))
    agg = sides.groupBy("league_id", "team").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.countDistinct("season").alias("seasons"), F.count(F.lit(1)).alias("matches"),
    )
    w = Window.partitionBy("league_id").orderBy("team")
    return agg.select(
        "league_id", "team", (F.row_number().over(w) - 1).cast("int").alias("team_index"),
        "first_season", "last_season", F.col("seasons").cast("long").alias("seasons"),
        F.col("matches").cast("long").alias("matches"),
    )


def _current_sql(body: str) -> str:
    from matchcast.sources.results import CURRENT_MATCHES_CTE

    return f"WITH {CURRENT_MATCHES_CTE} {body}"


# Reference SQL over the stored tables.
CLASS_DISTRIBUTION_SQL = _current_sql("""
, c AS (SELECT league_id,
          CASE WHEN outcome = 'H' THEN 2 WHEN outcome = 'D' THEN 1 WHEN outcome = 'A' THEN 0
               WHEN home_goals > away_goals THEN 2 WHEN home_goals = away_goals THEN 1
               WHEN home_goals < away_goals THEN 0 END AS hr FROM current_matches),
  k AS (SELECT * FROM (VALUES ('H', 2), ('D', 1), ('A', 0)) v(outcome, code)),
  t AS (SELECT league_id, count(*) AS total FROM c GROUP BY 1)
SELECT t.league_id, k.outcome, count(c.hr) AS matches,
       round(100.0 * count(c.hr) / t.total, 1) AS pct
FROM t CROSS JOIN k LEFT JOIN c ON c.league_id = t.league_id AND c.hr = k.code
GROUP BY t.league_id, k.outcome, t.total""")

TEAM_NAME_MISMATCHES_SQL = _current_sql("""
, h AS (SELECT DISTINCT league_id, home_team AS team FROM current_matches),
  a AS (SELECT DISTINCT league_id, away_team AS team FROM current_matches)
SELECT league_id, team, 'home_only' AS side FROM (SELECT * FROM h EXCEPT SELECT * FROM a) x
UNION ALL
SELECT league_id, team, 'away_only' FROM (SELECT * FROM a EXCEPT SELECT * FROM h) y""")

CHECK_RESULTS_SQL = _current_sql("""
, a AS (SELECT league_id, count(*) AS n,
          count(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN ('H', 'D', 'A')) AS bad_letter,
          count(*) FILTER (WHERE home_goals IS NULL OR away_goals IS NULL
                                 OR home_goals < 0 OR away_goals < 0) AS bad_goals,
          count(*) FILTER (WHERE outcome IS NULL OR home_goals IS NULL OR away_goals IS NULL
             OR outcome <> CASE WHEN home_goals > away_goals THEN 'H'
                                WHEN home_goals = away_goals THEN 'D' ELSE 'A' END) AS disagree
        FROM current_matches GROUP BY 1)
SELECT league_id, 'outcome_valid' AS "check", n AS observed, bad_letter AS violations,
       bad_letter = 0 AS passed FROM a
UNION ALL SELECT league_id, 'goals_non_negative', n, bad_goals, bad_goals = 0 FROM a
UNION ALL SELECT league_id, 'outcome_matches_goals', n, disagree, disagree = 0 FROM a""")

TEAM_UNIVERSE_SQL = _current_sql("""
, s AS (SELECT league_id, season, home_team AS team FROM current_matches
        UNION ALL SELECT league_id, season, away_team FROM current_matches),
  g AS (SELECT league_id, team, min(season) AS first_season, max(season) AS last_season,
          count(DISTINCT season) AS seasons, count(*) AS matches FROM s GROUP BY 1, 2)
SELECT league_id, team,
  CAST(row_number() OVER (PARTITION BY league_id ORDER BY team) - 1 AS INTEGER) AS team_index,
  first_season, last_season, seasons, matches
FROM g""")
