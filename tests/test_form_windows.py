"""Trailing-window features on small made-up histories and against brute-force loops."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchcast import catalog
from matchcast.operators import form
from tests import oracles

RESULTS = [2, 0, 1, 2, 2, 0, 1]


def _rows(spark, results, venues=None):
    """One made-up team playing one made-up opponent on consecutive weeks."""
    venues = venues or [1] * len(results)
    data = [(i + 1, 1, "2020-21", dt.date(2020, 8, 1) + dt.timedelta(days=7 * i), "A", "B", v, r)
            for i, (r, v) in enumerate(zip(results, venues))]
    return spark.createDataFrame(
        data, "match_id long, league_id long, season string, match_date date, team string, "
              "opponent string, is_home int, result int")


def _col(df, c):
    return [r[c] for r in df.orderBy("match_id").collect()]


def approx(xs):
    return [None if x is None else pytest.approx(x, abs=1e-6) for x in xs]


def test_known_window_values(spark):
    rows = _rows(spark, RESULTS)
    out = rows.select(
        "match_id", "result",
        form.complete_mean("result", 5).alias("w1"),
        form.partial_mean("result", 5, 3, form.VENUE).alias("w4"),
        form.h2h_record().alias("w6"),
        form.draw_rate(3).alias("w7"),
        form.last_match_draw().alias("w8"),
    )
    out = form.with_ewm_form(out.withColumns({"team": F.lit("A"), "league_id": F.lit(1),
                                              "match_date": F.lit(None).cast("date")})
                             .join(rows.select("match_id", "match_date").withColumnRenamed(
                                 "match_date", "d"), "match_id")
                             .withColumn("match_date", F.col("d")))
    assert _col(out, "w1") == approx([None] * 5 + [1.4, 1.0])
    assert _col(out, "w4") == approx([None] * 3 + [1.0, 1.25, 1.4, 1.0])
    assert _col(out, "form_ewm") == approx([None] * 3 + [0.957125, 1.274286, 1.462172, 1.127005])
    assert _col(out, "w6") == approx([1.0, 1.0, 1.0, 0.5, 1.5, 2.0, 1.0])
    assert _col(out, "w7") == approx([None] * 3 + [1 / 3, 1 / 3, 1 / 3, 0.0])
    assert _col(out, "w8") == [0, 0, 0, 1, 0, 0, 0]


def test_rolling_mean_needs_five_present_values(spark):
    vals = [1, 2, None, 4, 5, 6, 7, 8, 9]
    df = spark.createDataFrame(
        [(i + 1, 1, "A", dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(vals)],
        "match_id long, league_id long, team string, match_date date, gf int")
    got = _col(df.select("match_id", form.complete_mean("gf", 5).alias("m")), "m")
    assert got == approx([None] * 8 + [6.0])


def _ewm_loop(results):
    out = []
    for n in range(len(results)):
        prev = results[:n]
        num = den = 0.0
        valid = 0
        for j, r in enumerate(reversed(prev)):
            if r is None or (isinstance(r, float) and math.isnan(r)):
                continue
            w = 0.5 ** (j / 5)
            num += w * r
            den += w
            valid += 1
        out.append(num / den if valid >= 3 else None)
    return out


def test_weighted_form_matches_loop_over_long_history(spark):
    # A made-up team with a long history (more than one rebasing block) and some null results.
    results = [(i * 7 + i // 3) % 3 if i % 17 else None for i in range(4500)]
    rows = spark.createDataFrame(
        [(i + 1, 1, "A", dt.date(1900, 1, 1) + dt.timedelta(days=i), r)
         for i, r in enumerate(results)],
        "match_id long, league_id long, team string, match_date date, result int")
    got = _col(form.with_ewm_form(rows), "form_ewm")
    exp = _ewm_loop(results)
    for k, (a, b) in enumerate(zip(got, exp)):
        assert (a is None) == (b is None), k
        if a is not None:
            assert abs(a - b) < 1e-9, (k, a, b)


def test_weighted_form_matches_loop_on_stored_results(spark, odd):
    got = catalog.ewm_form(spark, odd).toPandas()
    cur = oracles.current_matches_pdf(odd)
    rows = []
    for _, m in cur.iterrows():
        hr = oracles.home_result(m)
        rows.append((m["league_id"], m["home_team"], m["match_date"], m["match_id"], hr))
        rows.append((m["league_id"], m["away_team"], m["match_date"], m["match_id"],
                     None if hr is None or (isinstance(hr, float) and math.isnan(hr)) else 2 - hr))
    tr = pd.DataFrame(rows, columns=["league_id", "team", "match_date", "match_id", "result"])
    exp = []
    for (lg, team), g in tr.groupby(["league_id", "team"]):
        g = g.sort_values(["match_date", "match_id"])
        for mid, v in zip(g["match_id"], _ewm_loop(list(g["result"]))):
            exp.append((mid, team, v))
    e = pd.DataFrame(exp, columns=["match_id", "team", "exp"])
    j = got.merge(e, on=["match_id", "team"])
    assert len(j) == len(got) == len(e)
    for a, b in zip(j["form_ewm"], j["exp"]):
        if b is None or (isinstance(b, float) and math.isnan(b)):
            assert a is None or math.isnan(a)
        else:
            assert abs(a - b) < 1e-9
