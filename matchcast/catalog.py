"""Named jobs over a dataset folder.

Each function takes a ``SparkSession`` and the folder that holds the stored tables and returns
the job's result as a DataFrame. The functions only wire tables to operators; the work is in
``matchcast.operators``, ``matchcast.sources`` and ``matchcast.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import session, tables
from matchcast.operators import drift, goals, metrics, monitor, perspective, profile, projection, quality
from matchcast.operators import features as feat
from matchcast.operators import form, many_fits, models, ratings, reports, scoring, selection, snapshots
from matchcast.operators import schedule as schedule_ops
from matchcast.sources import aliases as alias_src
from matchcast.plans import feature_store as store_plan
from matchcast.plans import forecasting, training, weekly
from matchcast.sources import feeds, pages, reconcile, results, sinks
from matchcast.streaming import results_stream


# ---------------------------------------------------------------------------------------------
# Shared inputs


def _current(spark: SparkSession, folder: str, columns=results.CURRENT_COLUMNS) -> DataFrame:
    session.prepare(spark)
    return results.current_matches(tables.deliveries(spark, folder), columns=columns)


def _aliases(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "team_aliases", ["source", "alias", "team"])


def _xg(spark: SparkSession, folder: str) -> DataFrame:
    feed = tables.read(spark, folder, "xg_feed", ["doc_id", "league_id", "fetched_at", "body"])
    return feeds.ingest_xg_feed(feed, _aliases(spark, folder))


def _fixtures(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    feed = tables.read(spark, folder, "fixture_feed")
    return feeds.ingest_fixture_feed(feed, _aliases(spark, folder))


def _team_rows(spark: SparkSession, folder: str, with_xg: bool = False) -> DataFrame:
    cur = _current(spark, folder)
    if with_xg:
        return feat.team_rows_with_xg(cur, _xg(spark, folder))
    return perspective.team_perspective(cur)


def _features(spark: SparkSession, folder: str, **options) -> DataFrame:
    return feat.build_features(_current(spark, folder, feat.MATCH_INPUTS), _xg(spark, folder), **options)


# ---------------------------------------------------------------------------------------------
# Result store and feeds


def current_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder)


def ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    files = tables.read(spark, folder, "result_files", ["path", "fetched_at", "body"])
    return results.ingest_results(files, _aliases(spark, folder))


def upsert_results(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.read(spark, folder, "result_files", ["path", "fetched_at", "body"])
    updates = results.ingest_results(files, _aliases(spark, folder), keep_order=True)
    return results.upsert_results(_current(spark, folder), updates)


def ingest_xg_feed(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return _xg(spark, folder)


def ingest_fixture_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _fixtures(spark, folder)


def normalize_team_names(spark: SparkSession, folder: str) -> DataFrame:
    cur = _current(spark, folder)
    xg_feed = tables.read(spark, folder, "xg_feed", ["doc_id", "league_id", "fetched_at", "body"])
    fx_feed = tables.read(spark, folder, "fixture_feed", ["league_id", "teams_json"])
    return alias_src.normalize_team_names(
        feeds.xg_spellings(xg_feed), feeds.fixture_spellings(fx_feed), _aliases(spark, folder), cur
    )


# ---------------------------------------------------------------------------------------------
# Team rows and features


def team_perspective(spark: SparkSession, folder: str) -> DataFrame:
    return _team_rows(spark, folder)


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    e = ratings.elo_ratings(_current(spark, folder))
    return e.select("match_id", "league_id", "elo_home_pre", "elo_away_pre", "elo_home_post",
                    "elo_away_post")


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    rows = _team_rows(spark, folder, with_xg=True)
    return rows.select(
        "match_id", "league_id", "team",
        *[form.complete_mean(m, 5).alias(n) for m, n in form.ROLLING_MEASURES],
    ).select("match_id", "league_id", "team", "gf_avg5", "ga_avg5", "sot_avg5", "sota_avg5",
             "corners_avg5", "corners_against_avg5", "xg_avg5", "xga_avg5", "form5")


def long_form(spark: SparkSession, folder: str) -> DataFrame:
    rows = _team_rows(spark, folder)
    return rows.select("match_id", "league_id", "team",
                       form.partial_mean("result", 20, 5).alias("form20"))


def ewm_form(spark: SparkSession, folder: str) -> DataFrame:
    stored = tables.read(spark, folder, "match_results").count()
    rows = _team_rows(spark, folder).repartition(session.tasks_for(spark, stored), *form.TEAM)
    return form.with_ewm_form(rows).select("match_id", "league_id", "team", "form_ewm")


def venue_form(spark: SparkSession, folder: str) -> DataFrame:
    rows = _team_rows(spark, folder)
    return rows.select("match_id", "league_id", "team", "is_home",
                       form.partial_mean("result", 5, 3, form.VENUE).alias("venue_form5"))


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    rows = _team_rows(spark, folder)
    return rows.select("match_id", "league_id", "team", form.rest_days().alias("days_rest"))


def h2h_record(spark: SparkSession, folder: str) -> DataFrame:
    rows = _team_rows(spark, folder)
    return rows.select("match_id", "league_id", "team", "opponent",
                       form.h2h_record().alias("h2h_record"))


def draw_rate(spark: SparkSession, folder: str) -> DataFrame:
    rows = _team_rows(spark, folder)
    return rows.select("match_id", "league_id", "team", form.draw_rate(3).alias("draw_rate3"))


def last_match_draw(spark: SparkSession, folder: str) -> DataFrame:
    rows = _team_rows(spark, folder)
    return rows.select("match_id", "league_id", "team", form.last_match_draw().alias("last_draw"))


def attach_xg(spark: SparkSession, folder: str) -> DataFrame:
    cur = _current(spark, folder)
    return feat.attach_xg(cur, _xg(spark, folder)).select("match_id", "league_id", "xg_home",
                                                          "xg_away")


def attach_opponent_form(spark: SparkSession, folder: str) -> DataFrame:
    f = _features(spark, folder)
    return f.select("match_id", "team", *[f"opp_{c}" for c in feat.OPPONENT_COPIES])


def feature_differences(spark: SparkSession, folder: str) -> DataFrame:
    f = _features(spark, folder, keep_margin=True)
    return f.select("match_id", "team", "elo_diff", "rest_diff", "xg_diff5", "xg_overperf5",
                    "xg_margin")


def sot_ratio(spark: SparkSession, folder: str) -> DataFrame:
    rows = _team_rows(spark, folder)
    means = rows.select("match_id", "team", form.complete_mean("sot", 5).alias("sot_avg5"),
                        form.complete_mean("sota", 5).alias("sota_avg5"))
    return means.select("match_id", "team", form.sot_ratio().alias("sot_ratio5"))


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)


def elo_by_division(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return ratings.elo_by_division(tables.read(spark, folder, "division_results"))


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    known = _aliases(spark, folder)
    files = tables.read(spark, folder, "result_files", ["path", "fetched_at", "body"])
    feed = tables.read(spark, folder, "xg_feed")
    return reconcile.reconcile_sources(
        _current(spark, folder), results.ingest_results(files, known, keep_order=True), feeds.xg_scores(feed, known))


# ---------------------------------------------------------------------------------------------
# Snapshots, fixtures and the goal model

# The evaluation date the registered jobs use: the day after the stored results end.
AS_OF = "2025-12-01"
CUTOFF = "2025-08-01"


def _team_rows_elo(spark: SparkSession, folder: str) -> DataFrame:
    """Team rows with post-match ratings. Snapshots, head-to-head summaries and counts all read
    them from the stored matches."""
    rated = ratings.rated_matches(_current(spark, folder, feat.MATCH_INPUTS))
    return perspective.team_perspective(rated, extra=(("elo_post", "elo_home_post", "elo_away_post"),))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "fixture_requests",
                       ["request_id", "league_id", "home_team", "away_team"])


def _forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "match_forecasts")


def _goal_params(spark: SparkSession, folder: str) -> DataFrame:
    return goals.latest_params(tables.read(spark, folder, "goal_params"))


def team_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.team_snapshot(_team_rows_elo(spark, folder))


def h2h_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.h2h_snapshot(_team_rows(spark, folder))


def h2h_insights(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.h2h_insights(_team_rows(spark, folder))


def _fixture_inputs(spark: SparkSession, folder: str):
    rows = _team_rows_elo(spark, folder)
    snaps = snapshots.team_snapshot(rows)
    pairs = snapshots.h2h_snapshot(rows)
    req = snapshots.trimmed_requests(_requests(spark, folder))
    return rows, snaps, pairs, req


def _validated(spark: SparkSession, folder: str):
    rows, snaps, pairs, req = _fixture_inputs(spark, folder)
    feats = snapshots.fixture_features(req, snaps, pairs)
    checked = snapshots.validate_fixtures(req, snapshots.team_match_counts(rows), feats)
    return rows, feats, checked


def validate_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return _validated(spark, folder)[2]


def fixture_features(spark: SparkSession, folder: str) -> DataFrame:
    _, feats, checked = _validated(spark, folder)
    ok = checked.filter("valid").select("request_id")
    return feats.join(ok, "request_id", "left_semi").select(
        "request_id", "side", *snapshots.FIXTURE_FEATURE_COLUMNS
    )


def predict_bidirectional(spark: SparkSession, folder: str) -> DataFrame:
    _, feats, checked = _validated(spark, folder)
    ok = checked.filter("valid").select("request_id")
    sides = feats.join(ok, "request_id", "left_semi")
    return scoring.predict_bidirectional(sides, scoring.FixedFormModel())


def feature_store(spark: SparkSession, folder: str) -> DataFrame:
    return store_plan.store(_features(spark, folder), session.new_folder(spark, "features"), AS_OF, CUTOFF)


def project_season(spark: SparkSession, folder: str) -> DataFrame:
    """The final table of every running season, as its remaining fixtures may turn out."""
    session.prepare(spark)
    feed, known = tables.read(spark, folder, "fixture_feed"), _aliases(spark, folder)
    return projection.project_season(
        feeds.feed_teams(feed, known), feeds.ingest_fixture_feed(feed, known, scheduled=False),
        league_table(spark, folder), _goal_params(spark, folder))


def time_decay_weights(spark: SparkSession, folder: str) -> DataFrame:
    return goals.time_decay_weights(_current(spark, folder))


def fit_goal_model(spark: SparkSession, folder: str) -> DataFrame:
    return goals.fit_goal_model(_current(spark, folder))


def _fixture_grid(spark: SparkSession, folder: str) -> DataFrame:
    fx = _fixtures(spark, folder)
    return goals.join_grids(fx, goals.pair_grids(fx, _goal_params(spark, folder)))


def score_grid(spark: SparkSession, folder: str) -> DataFrame:
    return goals.grid_rows(_fixture_grid(spark, folder), ["feed_id", "fixture_id"])


def goal_model_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    g = _fixture_grid(spark, folder)
    return g.select("feed_id", "fixture_id", "gm_loss", "gm_draw", "gm_win")


def likely_scoreline(spark: SparkSession, folder: str) -> DataFrame:
    g = _fixture_grid(spark, folder)
    return g.select("feed_id", "fixture_id", "scoreline", F.col("scoreline_p").alias("p"))


# ---------------------------------------------------------------------------------------------
# Forecast quality and reports


def implied_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.implied_probabilities(_current(spark, folder))


def score_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    lab = metrics.labelled_forecasts(_current(spark, folder), _forecasts(spark, folder))
    return metrics.score_forecasts(lab)


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.forecast_calibration(_current(spark, folder), _forecasts(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    lab = metrics.labelled_forecasts(_current(spark, folder), _forecasts(spark, folder))
    return metrics.classification_report(lab)


def market_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.market_baseline(_current(spark, folder))


def expected_points_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.expected_points_table(_current(spark, folder), _forecasts(spark, folder))


def standings_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.standings_rank(expected_points_table(spark, folder))


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.league_table(_team_rows(spark, folder))


def recent_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_predictions(_current(spark, folder), _forecasts(spark, folder))


def _backtests(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.read(spark, folder, "backtest_seasons")


def backtest_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backtest_kpis(_backtests(spark, folder))


def market_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_gap_summary(_backtests(spark, folder))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.read(spark, folder, "eval_history")


def recent_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_evaluations(_history(spark, folder))


def next_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return schedule_ops.next_fixtures(_fixtures(spark, folder))


def latest_round(spark: SparkSession, folder: str) -> DataFrame:
    return schedule_ops.latest_round(_current(spark, folder))


def schedule(spark: SparkSession, folder: str) -> DataFrame:
    return schedule_ops.schedule(_fixtures(spark, folder), _current(spark, folder))


# ---------------------------------------------------------------------------------------------
# Monitoring


def staleness(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.staleness(_current(spark, folder), AS_OF)


def evaluate_window(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.evaluate_window(_current(spark, folder), _forecasts(spark, folder), AS_OF)


def promotion_gate(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.promotion_gate(_current(spark, folder), _forecasts(spark, folder), AS_OF)


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    records = evaluate_window(spark, folder)
    return monitor.append_history(_history(spark, folder), records)


def _drift(spark: SparkSession, folder: str) -> DataFrame:
    rows = feat.complete_rows(_features(spark, folder))
    return drift.drift_report(rows, feat.MODEL_INPUTS, AS_OF, CUTOFF)


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return _drift(spark, folder)


def retrain_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.retrain_reasons(evaluate_window(spark, folder), _drift(spark, folder))


def population_stability(spark: SparkSession, folder: str) -> DataFrame:
    return drift.population_stability(_current(spark, folder))


def feature_deciles_approx(spark: SparkSession, folder: str) -> DataFrame:
    rows = feat.complete_rows(_features(spark, folder)).filter(
        F.col("match_date") < F.lit(CUTOFF).cast("date"))
    return drift.feature_deciles_approx(rows, feat.MODEL_INPUTS)


# ---------------------------------------------------------------------------------------------
# Row selection and profiling


def evaluation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return selection.evaluation_rows(_features(spark, folder), AS_OF)


def season_rows(spark: SparkSession, folder: str) -> DataFrame:
    return selection.season_rows(_features(spark, folder))


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return selection.time_split(_features(spark, folder), CUTOFF)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).select("match_id", "team", "match_date", "split")


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    train = _split(spark, folder).filter(F.col("split") == "train")
    train = session.cut_lineage(train.select("match_id", "team", "match_date", "is_home"))
    return selection.time_series_folds(train).select("match_id", "team", "position", "test_fold")


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    train = _split(spark, folder).filter(F.col("split") == "train")
    return selection.sample_rows(train.select("match_id", "team"))


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return selection.category_codes(_team_rows(spark, folder))


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    train = _split(spark, folder).filter(F.col("split") == "train")
    return profile.feature_correlation(train)


def correlated_features(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlated_features(feature_correlation(spark, folder))


# ---------------------------------------------------------------------------------------------
# Data-quality checks


def _current_with_xg(spark: SparkSession, folder: str) -> DataFrame:
    return feat.attach_xg(_current(spark, folder), _xg(spark, folder))


def check_schema_and_dates(spark: SparkSession, folder: str) -> DataFrame:
    stored = tables.read(spark, folder, "match_results")
    day = F.col("match_date") if "match_date" in stored.columns else F.lit(None).cast("date")
    dated = stored.select("match_id", "league_id", day.alias("match_date"), "loaded_at")
    latest = dated.groupBy("match_id").agg(F.max_by(F.struct("league_id", "match_date"), "loaded_at").alias("m"))
    return quality.check_schema_and_dates(latest.select("match_id", "m.*"), stored.columns)


def check_results(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_results(_current(spark, folder))


def check_season_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_season_completeness(_current(spark, folder))


def check_odds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_odds(_current(spark, folder))


def check_xg_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_xg_coverage(_current_with_xg(spark, folder))


def team_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.team_name_mismatches(_current(spark, folder))


def coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    cur = results.current_matches(tables.deliveries(spark, folder), with_deliveries=True)
    return quality.coverage_counts(feat.attach_xg(cur, _xg(spark, folder)))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.class_distribution(_current(spark, folder))


def team_universe(spark: SparkSession, folder: str) -> DataFrame:
    return quality.team_universe(_current(spark, folder))


# ---------------------------------------------------------------------------------------------
# Stored pages


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.read(spark, folder, "scraped_pages", ["page_id", "url", "status", "html"])


def extract_html_tables(spark: SparkSession, folder: str) -> DataFrame:
    return pages.extract_html_tables(_pages(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return pages.extract_links(_pages(spark, folder))


def scrape_team_match_logs(spark: SparkSession, folder: str) -> DataFrame:
    return pages.scrape_team_match_logs(_pages(spark, folder))


def clean_match_log(spark: SparkSession, folder: str) -> DataFrame:
    stored = _pages(spark, folder)
    return pages.clean_match_log(pages.scrape_team_match_logs(stored), pages.squad_names(stored), _current(spark, folder))


def check_columns_equal(spark: SparkSession, folder: str) -> DataFrame:
    return pages.check_columns_equal(scrape_team_match_logs(spark, folder))


# ---------------------------------------------------------------------------------------------
# Outcome models


def _train_test(spark: SparkSession, folder: str, sets: dict | None = None):
    """Training rows, test rows and both, with the inputs of all ``sets`` or the usual ones; no other feature is stored."""
    inputs = dict.fromkeys(c for cols in (sets or {"standard": feat.MODEL_INPUTS}).values() for c in cols)
    split = selection.time_split(_features(spark, folder, extra=bool(sets)), CUTOFF)
    split = session.cut_lineage(split.select(*dict.fromkeys([*training.KEYS, *inputs, "split"])))
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test"), split


def _fit_and_score(spark: SparkSession, folder: str, family: str) -> DataFrame:
    train, test, _ = _train_test(spark, folder)
    model = models.fit(family, train)
    return model.transform(test).select("match_id", "team", *models.PROBS)


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_score(spark, folder, "logistic")


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_score(spark, folder, "forest")


def _boost_and_score(spark: SparkSession, folder: str, family: str) -> DataFrame:
    _, test, split = _train_test(spark, folder)
    return training.single_model(split, family).transform(test).select("match_id", "team", *models.PROBS)


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _boost_and_score(spark, folder, "boosting")


def fit_subsampled_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _boost_and_score(spark, folder, "subsampled_boosting")


def calibrate_isotonic(spark: SparkSession, folder: str) -> DataFrame:
    _, test, split = _train_test(spark, folder)
    return training.calibrated_model(split).transform(test).select("match_id", "team", *models.PROBS)


def forecast_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the calibrated model as a version, load it, and forecast all upcoming fixtures with it."""
    model = training.calibrated_model(_train_test(spark, folder)[2])
    path = sinks.save_model_version(model, session.new_folder(spark, "models"), "v1", model.inputs, {"family": "logistic"})
    return forecasting.forecast_with_model(
        _fixtures(spark, folder), _team_rows_elo(spark, folder), many_fits.load(spark, f"{path}/model"))


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    rows = feat.complete_rows(_features(spark, folder))
    rows = session.cut_lineage(rows.select(*dict.fromkeys([*training.KEYS, *feat.MODEL_INPUTS])))
    return training.walk_forward_backtest(spark, rows, metrics.implied_probabilities(_current(spark, folder)))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    return training.grid_search(spark, _train_test(spark, folder)[2])


def train_and_select(spark: SparkSession, folder: str) -> DataFrame:
    return training.train_and_select(spark, _train_test(spark, folder)[2])[0]


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    return training.compare_feature_sets(spark, _train_test(spark, folder, training.feature_sets())[2])


# ---------------------------------------------------------------------------------------------
# Forecasting, the weekly job and streams


def fixture_report(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.fixture_report(_requests(spark, folder), _team_rows_elo(spark, folder),
                                      _goal_params(spark, folder))


def forecast_upcoming_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.forecast_upcoming_fixtures(
        _fixtures(spark, folder), _team_rows_elo(spark, folder), _goal_params(spark, folder)
    )


def monitor_and_retrain(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.read(spark, folder, "result_files", ["path", "fetched_at", "body"])
    updates = results.ingest_results(files, _aliases(spark, folder), keep_order=True)
    return weekly.monitor_and_retrain(
        spark, _current(spark, folder), updates, _xg(spark, folder), _forecasts(spark, folder),
        AS_OF, CUTOFF, model_root=session.new_folder(spark, "models"),
    )


def _delivery_files(folder: str) -> str:
    """The delivery table as a pattern: a stream reads a single file only by pattern."""
    return tables.path_of(folder, "{match_results}")


def stream_match_updates(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return results_stream.stream_match_updates(spark, _delivery_files(folder))


def stream_team_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return results_stream.stream_team_snapshots(spark, _delivery_files(folder))


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    f = _features(spark, folder).na.drop(subset=["form20", "opp_form20", "h2h_record"])
    return scoring.score_rows(f, scoring.FixedFormModel()).select(
        "match_id", "team", "p_loss", "p_draw", "p_win", "pick")


def elo_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.elo_table(_team_rows_elo(spark, folder))
