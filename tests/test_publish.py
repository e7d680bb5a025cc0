"""Publishing jobs write what they promise and can be repeated."""

import tempfile

from matchcast.plans import publish


def test_history_only_grows_and_reports_nest(spark, sf001):
    out = tempfile.mkdtemp(prefix="publish-")
    a = publish.append_evaluations(spark, sf001, out).count()
    runs = [r.run_id for r in publish.append_evaluations(spark, sf001, out).collect()]
    assert a > 0 and sorted(runs) == list(range(1, 2 * a + 1))
    path = publish.publish_drift_report(spark, sf001, out)
    rec = spark.read.json(path).first()
    assert set(["drifted_features", "psi", "top_features"]) <= set(rec.asDict())


def test_ingest_counts(spark, tiny):
    out = tempfile.mkdtemp(prefix="publish-")
    counts = publish.publish_ingested_results(spark, tiny, out).collect()
    stored = spark.read.parquet(f"{out}/results")
    assert sum(r["kept_lines"] for r in counts) == stored.count()
    assert "season" in stored.columns


def test_clean_match_logs(spark, tiny):
    out = tempfile.mkdtemp(prefix="publish-")
    differing, one_sided = publish.publish_clean_match_logs(spark, tiny, out)
    stored = spark.read.parquet(f"{out}/clean_match_logs")
    assert stored.count() > 0 and "shot_xg" not in stored.columns
    assert differing.filter("xg = shot_xg").count() == 0
    names = {r.name for r in one_sided.collect()}
    teams = {r[0] for r in stored.select("team").distinct().collect()}
    opponents = {r[0] for r in stored.select("opponent").distinct().collect()}
    assert names == (teams ^ opponents) - {None}
