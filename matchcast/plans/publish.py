"""Publishing jobs: run a job and store its result where downstream readers expect it.

Each function takes the session, the folder of stored input tables and an output root, writes
its tables under that root and returns what it wrote. Overwritten tables replace the previous
run; versioned tables add a committed ``version=<n>`` folder; the history only ever grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import catalog, session, tables
from matchcast.operators import features as feat
from matchcast.operators import goals, monitor
from matchcast.plans import training
from matchcast.sources import pages, results, sinks


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_current_matches(spark: SparkSession, folder: str, out: str) -> str:
    path = _path(out, "current_matches")
    sinks.write_table(catalog.current_matches(spark, folder), path)
    return path


def publish_ingested_results(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Canonical rows partitioned by season; returns kept and skipped line counts per file."""
    session.prepare(spark)
    files = tables.read(spark, folder, "result_files", ["path", "fetched_at", "body"])
    sinks.write_table(catalog.ingest_results(spark, folder), _path(out, "results"),
                      partition_by=["season"])
    return results.ingest_line_counts(files)


def publish_merged_store(spark: SparkSession, folder: str, out: str) -> str:
    return sinks.write_version(catalog.upsert_results(spark, folder), _path(out, "store"))


def publish_xg(spark: SparkSession, folder: str, out: str) -> str:
    path = _path(out, "xg")
    sinks.write_table(catalog.ingest_xg_feed(spark, folder), path)
    return path


def publish_features(spark: SparkSession, folder: str, out: str) -> str:
    path = _path(out, "features")
    sinks.write_table(catalog.build_features(spark, folder), path, partition_by=["league_id"])
    return path


def publish_goal_params(spark: SparkSession, folder: str, out: str,
                        version: int | None = None) -> str:
    fitted = catalog.fit_goal_model(spark, folder).withColumn("fitted_at", F.current_timestamp())
    return sinks.write_version(fitted, _path(out, "goal_params"), version)


def publish_forecasts(spark: SparkSession, folder: str, out: str) -> str:
    path = _path(out, "fixture_forecasts")
    sinks.write_table(catalog.forecast_upcoming_fixtures(spark, folder), path)
    return path


def publish_drift_report(spark: SparkSession, folder: str, out: str) -> str:
    path = _path(out, "drift_latest")
    sinks.write_drift_report(catalog.drift_report(spark, folder), path)
    return path


def append_evaluations(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append this run's evaluation records to the stored history; returns the history.

    Run ids continue after the greatest one in the history, or from 1 where there is none.
    """
    path = _path(out, "eval_history")
    history = sinks.read_history(spark, path)
    last = history.agg(F.max("run_id")).first()[0] if history is not None else 0
    records = monitor.number_records(catalog.evaluate_window(spark, folder), last or 0, "v42")
    return sinks.append_history(records, path)


def publish_backtest(spark: SparkSession, folder: str, out: str) -> str:
    path = _path(out, "backtest")
    sinks.write_table(catalog.walk_forward_backtest(spark, folder), path)
    return path


def publish_selected_model(spark: SparkSession, folder: str, out: str, version: str,
                           grids=None) -> DataFrame:
    """Train and select a classifier, save it and the goal model under one version.

    The version counts once its metadata are there, which are written last.
    """
    _, _, split = catalog._train_test(spark, folder)
    board, fitted = training.train_and_select(spark, split, grids=grids)
    best = board.filter("selected").select("family").first()[0]
    root = _path(out, "models")
    params = goals.fit_goal_model(catalog._current(spark, folder))
    sinks.write_table(params, f"{root}/{version}/goal_params")
    sinks.save_model_version(fitted[best], root, version, feat.MODEL_INPUTS, {"family": best})
    return board


def publish_match_logs(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Merged scraped logs, overwritten; returns rows and non-null counts per team."""
    logs = catalog.scrape_team_match_logs(spark, folder)
    sinks.write_table(logs, _path(out, "match_logs"))
    return pages.log_coverage(spark.read.parquet(_path(out, "match_logs")))


def publish_clean_match_logs(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned scraped logs, overwritten; returns the log rows whose two xG columns differ, and the
    names that occur only as team or only as opponent."""
    path = _path(out, "clean_match_logs")
    sinks.write_table(catalog.clean_match_log(spark, folder), path)
    return pages.xg_differences(catalog.scrape_team_match_logs(spark, folder)), pages.one_sided_names(spark.read.parquet(path))
