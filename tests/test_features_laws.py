"""Feature-table laws: no leakage, independence from row order and other leagues, mirroring."""

import math
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from matchcast import catalog, session, tables
from matchcast.operators import features, profile
from matchcast.sources import results

FORM = [c for c in features.FEATURE_COLUMNS if c not in
        ("match_id", "league_id", "season", "match_date", "team", "opponent", "is_home", "result",
         "elo_post")]


def _features(spark, cur):
    return features.build_features(cur, None).toPandas().set_index(["match_id", "team"]).sort_index()


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) < 1e-9


def test_changing_a_result_changes_nothing_up_to_that_match(spark, tiny):
    cur = results.current_matches(tables.deliveries(spark, tiny)).persist()
    target = cur.orderBy("match_date", "match_id").select("match_id", "match_date").collect()[800]
    flipped = cur.withColumns({
        "home_goals": F.when(F.col("match_id") == target["match_id"], F.col("home_goals") + 5)
        .otherwise(F.col("home_goals")),
        "outcome": F.when(F.col("match_id") == target["match_id"], F.lit("H"))
        .otherwise(F.col("outcome")),
    })
    a = _features(spark, cur)
    b = _features(spark, flipped)
    early = a[a["match_date"] <= target["match_date"]].index
    for c in FORM:
        for k in early:
            assert _same(a.at[k, c], b.at[k, c]), (c, k)


def test_layout_and_other_leagues_do_not_matter(spark, tiny, odd):
    cur = results.current_matches(tables.deliveries(spark, tiny)).persist()
    league = cur.select("league_id").first()[0]
    alone = _features(spark, cur.filter(F.col("league_id") == league).repartition(3))
    mixed = _features(spark, cur.repartition(5, "home_team").orderBy(F.rand(1)))
    mixed = mixed[mixed["league_id"] == league]
    assert len(alone) == len(mixed)
    for c in FORM:
        for k in alone.index[:400]:
            assert _same(alone.at[k, c], mixed.at[k, c]), (c, k)


def test_opponent_copies_mirror(spark, tiny):
    f = _features(spark, results.current_matches(tables.deliveries(spark, tiny))).reset_index()
    pairs = f.merge(f, left_on=["match_id", "opponent"], right_on=["match_id", "team"],
                    suffixes=("", "_o"))
    assert len(pairs) == len(f)
    for c in ("form5", "form20", "days_rest", "sot_ratio5"):
        for x, y in zip(pairs[f"opp_{c}"], pairs[f"{c}_o"]):
            assert _same(x, y)
    assert ((pairs["result"] + pairs["result_o"]) == 2).all()


def test_leagues_of_any_size_give_the_same_rows(spark, tiny):
    """Whether a league stays in one task or its teams are shuffled must not show in the features."""
    cur, xg = results.current_matches(tables.deliveries(spark, tiny)), catalog.ingest_xg_feed(spark, tiny)
    got = [features.build_features(cur, xg, whole_league=n).toPandas().set_index(["match_id", "team"]).sort_index() for n in (0, 300, 10 ** 9)]
    assert got[0]["xg_avg5"].notna().any()
    pd.testing.assert_frame_equal(got[0], got[2])
    pd.testing.assert_frame_equal(got[1], got[2])


def test_correlations_match_plain_ones(spark):
    """Made-up columns with gaps, far from zero, and one constant; sums of several parts are merged."""
    rng = np.random.default_rng(3)
    x = pd.DataFrame(rng.normal(size=(600, 3)), columns=["a", "b", "c"]).assign(d=7.1)
    x["b"] = 1e6 + x["a"] + x["b"]
    x.loc[::7, "a"] = np.nan
    got = reduce(add, [profile.Comoments.of(part.to_numpy()) for part in (x[:100], x[100:], x[:0].reindex([0]))]).correlation()
    assert np.allclose(got[:3, :3], x[["a", "b", "c"]].corr(), atol=1e-9)
    rows = spark.createDataFrame(x.astype(object).where(x.notna(), None), "a double, b double, c double, d double")
    out = {(r.feature_a, r.feature_b): r.abs_corr for r in profile.feature_correlation(rows, ["a", "b", "c", "d"]).collect()}
    assert len(out) == 6 and out["a", "d"] is None and abs(out["a", "b"] - x["a"].corr(x["b"])) < 1e-9


def test_weighted_form_deals_rows_by_their_number(spark, tiny, monkeypatch):
    """More matches go to more tasks, whatever their compressed size."""
    assert session.tasks_for(spark, 50_000_000) == 1000
    monkeypatch.setattr(session, "tasks_for", lambda *_: 13)
    assert catalog.ewm_form(spark, tiny).rdd.getNumPartitions() == 13


def test_features_deal_rows_by_their_number(spark, tiny, monkeypatch):
    monkeypatch.setattr(features, "tasks_for", lambda *_: 13)
    assert catalog.build_features(spark, tiny).rdd.getNumPartitions() == 13


def test_features_leave_rated_leagues_in_their_tasks(spark, tiny):
    """The form windows and opponent copies follow the stored ratings without another shuffle."""
    plan = catalog.build_features(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan


def test_season_rows_compute_the_features_once(spark, tiny):
    rows = catalog.season_rows(spark, tiny)
    assert "Window" not in rows._jdf.queryExecution().toString() and rows.count() > 0
