"""Pre-match form from team rows: trailing windows that end before the current match.

Every frame counts rows in the team's order ``(match_date, match_id)`` and stops one row before
the current match, so no feature sees its own result. Windows run across seasons. Expressions
that share a partitioning and order are computed in one projection so they share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("match_date", "match_id")
TEAM = ("league_id", "team")
VENUE = ("league_id", "team", "is_home")
PAIR = ("league_id", "team", "opponent")

# Measures averaged over the previous five matches and their output names.
ROLLING_MEASURES = (
    ("gf", "gf_avg5"), ("ga", "ga_avg5"), ("sot", "sot_avg5"), ("sota", "sota_avg5"),
    ("corners", "corners_avg5"), ("corners_against", "corners_against_avg5"),
    ("xg", "xg_avg5"), ("xga", "xga_avg5"), ("result", "form5"),
)

def _w(keys, lower: int):
    return Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(lower, -1)


def complete_mean(c: str, n: int, keys=TEAM) -> Column:
    """Mean of the previous ``n`` values; null unless all ``n`` exist and are non-null."""
    w = _w(keys, -n)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def partial_mean(c: str, n: int, min_values: int, keys=TEAM) -> Column:
    """Mean of the non-null values among the previous ``n``; null under ``min_values``."""
    w = _w(keys, -n)
    return F.when(F.count(c).over(w) >= min_values, F.avg(c).over(w))


def rest_days(cap: int = 21, first: int = 7) -> Column:
    """Days since the team's previous match, capped; ``first`` for a first match."""
    prev = F.lag("match_date").over(Window.partitionBy(*TEAM).orderBy(*ORDER))
    return F.least(F.coalesce(F.datediff("match_date", prev), F.lit(first)), F.lit(cap)).cast("int")


def h2h_record(n: int = 2, prior: float = 1.0) -> Column:
    """Mean result of the previous ``n`` meetings with the same opponent, else ``prior``."""
    w = _w(PAIR, -n)
    return F.coalesce(F.when(F.count("result").over(w) == n, F.avg("result").over(w)),
                      F.lit(prior)).cast("double")


def draw_rate(n: int = 3) -> Column:
    """Share of draws in the previous ``n``; null unless all ``n`` results exist."""
    w = _w(TEAM, -n)
    draws = F.sum(F.when(F.col("result") == 1, 1).otherwise(0)).over(w)
    return F.when(F.count("result").over(w) == n, draws / F.lit(float(n)))


def last_match_draw() -> Column:
    prev = F.lag("result").over(Window.partitionBy(*TEAM).orderBy(*ORDER))
    return F.coalesce((prev == 1).cast("int"), F.lit(0))


# Rows per block of the weighted form. Within a block weights are rebased to the block start,
# so 0.5^(-2047/5), about 2^409, is the largest factor and no double overflows; terms two
# blocks back weigh below 2^-409 and vanish.
EWM_BLOCK = 2048


def with_ewm_form(rows: DataFrame, halflife: float = 5.0, min_values: int = 3,
                  out: str = "form_ewm") -> DataFrame:
    """Weighted mean of all earlier results, weight 0.5^(j / halflife), j = 0 for the latest.

    Exact running sums replace a history array: with k the row's position in the team's
    order and e = k div B its block, each earlier row contributes r_k * a^-(k mod B) with
    a = 0.5^(1/halflife). Running sums within the current block plus a^B times the previous
    block's total give the weighted sums up to the common factor a^(n-1-eB), which cancels in
    the ratio. Null results add nothing but still take a position. Every window is keyed by
    (league, team), so no extra shuffle is needed. The blocks follow the team's order, so all
    windows after the first share one sort by block.
    """
    B = EWM_BLOCK
    alpha = 0.5 ** (1.0 / halflife)
    team = Window.partitionBy(*TEAM).orderBy(*ORDER)
    x = rows.withColumn("__k", F.row_number().over(team) - 1)
    x = x.withColumns({
        "__blk": (F.col("__k") / B).cast("long"),
        "__scale": F.pow(F.lit(alpha), -(F.col("__k") % B).cast("double")),
    })
    x = x.withColumns({
        "__a": F.coalesce(F.col("result").cast("double"), F.lit(0.0)) * F.col("__scale"),
        "__d": F.when(F.col("result").isNotNull(), F.col("__scale")).otherwise(F.lit(0.0)),
    })
    blk = Window.partitionBy(*TEAM, "__blk").orderBy(*ORDER)
    team = Window.partitionBy(*TEAM).orderBy("__blk", *ORDER)
    before = blk.rowsBetween(Window.unboundedPreceding, -1)
    upto = blk.rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumns({
        "__na": F.coalesce(F.sum("__a").over(before), F.lit(0.0)),
        "__nd": F.coalesce(F.sum("__d").over(before), F.lit(0.0)),
        "__ia": F.sum("__a").over(upto),
        "__id": F.sum("__d").over(upto),
        "__cnt": F.count("result").over(team.rowsBetween(Window.unboundedPreceding, -1)),
    })
    first_in_block = (F.col("__k") % B) == 0
    x = x.withColumns({
        "__pa": F.when(first_in_block, F.lag("__ia").over(team)),
        "__pd": F.when(first_in_block, F.lag("__id").over(team)),
    })
    whole = Window.partitionBy(*TEAM, "__blk")
    carry = alpha ** B
    x = x.withColumns({
        "__ta": F.coalesce(F.max("__pa").over(whole), F.lit(0.0)),
        "__td": F.coalesce(F.max("__pd").over(whole), F.lit(0.0)),
    })
    value = (F.col("__na") + carry * F.col("__ta")) / (F.col("__nd") + carry * F.col("__td"))
    x = x.withColumn(out, F.when(F.col("__cnt") >= min_values, value))
    return x.drop(*[c for c in x.columns if c.startswith("__")])


def sot_ratio(sot: str = "sot_avg5", sota: str = "sota_avg5") -> Column:
    """Own share of shots on target; 0.5 when either mean is missing or the sum is not positive."""
    s, a = F.col(sot), F.col(sota)
    return F.when(s.isNotNull() & a.isNotNull() & ((s + a) > 0), s / (s + a)).otherwise(F.lit(0.5))


THREE_MATCH_MEASURES = (("gf", "gf_avg3"), ("ga", "ga_avg3"), ("sot", "sot_avg3"),
                        ("sota", "sota_avg3"), ("result", "form3"))


def with_team_form(rows: DataFrame, measures=ROLLING_MEASURES, window: int = 5,
                   extra: bool = False) -> DataFrame:
    """All per-team features: rolling means, long and weighted form, rest, venue and h2h.

    ``extra`` adds three-match means, the three-match draw rate and the last-match draw flag.
    """
    cols = [complete_mean(m, window).alias(name) for m, name in measures if m in rows.columns]
    if extra:
        cols += [complete_mean(m, 3).alias(name) for m, name in THREE_MATCH_MEASURES]
        cols += [draw_rate(3).alias("draw_rate3"), last_match_draw().alias("last_draw")]
    cols += [
        partial_mean("result", 20, 5).alias("form20"),
        rest_days().alias("days_rest"),
        partial_mean("result", 5, 3, VENUE).alias("venue_form5"),
        h2h_record().alias("h2h_record"),
    ]
    return with_ewm_form(rows.select("*", *cols))


def with_opponent_copies(rows: DataFrame, columns, match=("match_id",)) -> DataFrame:
    """Copy the other team row of the same match under an ``opp_`` prefix.

    The two rows of a match meet in a window over ``match_id`` ordered by ``is_home``: the away
    row reads the home row with ``lead`` and the home row reads the away row with ``lag``.
    """
    w = Window.partitionBy(*match).orderBy("is_home")
    home = F.col("is_home") == 1
    return rows.select(
        "*",
        *[F.when(home, F.lag(c).over(w)).otherwise(F.lead(c).over(w)).alias(f"opp_{c}")
          for c in columns],
    )


def _sql(select: str) -> str:
    from matchcast.operators.perspective import team_rows_sql

    return team_rows_sql(select)


_TEAM_W = "PARTITION BY league_id, team ORDER BY match_date, match_id"

# Reference SQL for the window features, over the stored tables.
LONG_FORM_SQL = _sql(f"""
SELECT match_id, league_id, team,
  CASE WHEN count(result) OVER w >= 5 THEN avg(result) OVER w END AS form20
FROM team_rows WINDOW w AS ({_TEAM_W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)""")

VENUE_FORM_SQL = _sql("""
SELECT match_id, league_id, team, is_home,
  CASE WHEN count(result) OVER w >= 3 THEN avg(result) OVER w END AS venue_form5
FROM team_rows WINDOW w AS (PARTITION BY league_id, team, is_home ORDER BY match_date, match_id
                            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)""")

REST_DAYS_SQL = _sql(f"""
SELECT match_id, league_id, team,
  CAST(least(coalesce(date_diff('day', lag(match_date) OVER w, match_date), 7), 21) AS INTEGER)
    AS days_rest
FROM team_rows WINDOW w AS ({_TEAM_W})""")

H2H_RECORD_SQL = _sql("""
SELECT match_id, league_id, team, opponent,
  coalesce(CASE WHEN count(result) OVER w = 2 THEN avg(result) OVER w END, 1.0) AS h2h_record
FROM team_rows WINDOW w AS (PARTITION BY league_id, team, opponent ORDER BY match_date, match_id
                            ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)""")

DRAW_RATE_SQL = _sql(f"""
SELECT match_id, league_id, team,
  CASE WHEN count(result) OVER w = 3
       THEN sum(CASE WHEN result = 1 THEN 1 ELSE 0 END) OVER w / 3.0 END AS draw_rate3
FROM team_rows WINDOW w AS ({_TEAM_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)""")

LAST_MATCH_DRAW_SQL = _sql(f"""
SELECT match_id, league_id, team,
  CASE WHEN lag(result) OVER w = 1 THEN 1 ELSE 0 END AS last_draw
FROM team_rows WINDOW w AS ({_TEAM_W})""")
