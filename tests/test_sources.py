"""Ingest of stored CSV, JSON and HTML payloads; the payloads here are made up for the tests."""

import datetime as dt

import pytest

from matchcast import catalog, tables
from matchcast.sources import feeds, results

ALIASES = [("results", "Old Town FC", "Old Town"), ("xg", "old town", "Old Town"),
           ("fixtures", "OLD TOWN", "Old Town"), ("results", "Old Town FC", "Old Town")]


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame(ALIASES, "source string, alias string, team string")


def test_csv_layouts_bom_crlf_and_blank_teams(spark, aliases):
    old = "﻿Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HS,AS,HST,AST,HC,AC,B365H,B365D,B365A\r\n" \
          "L1,08/08/15, Old Town FC ,River,2,1,H,10,8,5,3,6,2,1.9,3.4,4.2\r\n" \
          ",,,,,,,,,,,,,,,\r\n"
    new = "Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG,HS,AS,HST,AST,HC,AC,B365H,B365D,B365A,Referee\n" \
          "L1,13/08/2016,15:00,River,Old Town FC,0,0,D,0,0,7,9,2,4,3,5,,x,3.1,R\n"
    files = spark.createDataFrame([
        ("landing/results/7/1516.csv", dt.datetime(2016, 6, 1), old),
        ("landing/results/7/1617.csv", dt.datetime(2017, 6, 1), new),
    ], "path string, fetched_at timestamp, body string")
    rows = {r["season"]: r for r in results.ingest_results(files, aliases).collect()}
    assert set(rows) == {"2015-16", "2016-17"}
    a, b = rows["2015-16"], rows["2016-17"]
    assert a["match_date"] == dt.date(2015, 8, 8) and b["match_date"] == dt.date(2016, 8, 13)
    assert a["home_team"] == "Old Town" and b["away_team"] == "Old Town"
    assert a["league_id"] == 7 and a["home_goals"] == 2 and a["odds_away"] == 4.2
    assert b["odds_home"] is None and b["odds_draw"] is None and b["odds_away"] == 3.1
    assert b["home_shots"] == 7 and b["away_corners"] == 5
    counts = {r["source_path"]: (r["kept_lines"], r["skipped_lines"])
              for r in results.ingest_line_counts(files).collect()}
    assert counts["landing/results/7/1516.csv"] == (1, 1)


def test_xg_documents(spark, aliases):
    body = ('{"dates":[{"id":"1","isResult":true,"h":{"id":"1","title":"old town "},'
            '"a":{"id":"2","title":"River"},"goals":{"h":"1","a":"0"},'
            '"xG":{"h":"1.25","a":"0.5"},"datetime":"2020-01-02 01:30:00"},'
            '{"id":"2","isResult":false,"h":{"id":"2","title":"River"},"a":{"id":"1","title":"x"},'
            '"goals":{"h":null,"a":null},"xG":{"h":null,"a":null},"datetime":"2020-02-01 12:00:00"}]}')
    docs = spark.createDataFrame([
        (1, 5, dt.datetime(2020, 3, 1), body), (2, 5, dt.datetime(2020, 3, 2), body),
        (3, 5, dt.datetime(2020, 3, 3), '{"dates": [ {"id": '),
    ], "doc_id long, league_id long, fetched_at timestamp, body string")
    rows = feeds.ingest_xg_feed(docs, aliases).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["date"] == dt.date(2020, 1, 1)
    assert r["home_team"] == "Old Town" and r["xg_home"] == 1.25 and r["xg_away"] == 0.5


def test_fixture_feed(spark, aliases):
    fixtures = ('[{"id":1,"event":3,"kickoff_time":"2025-12-06T15:00:00Z","team_h":1,"team_a":2,'
                '"finished":false},{"id":2,"event":3,"kickoff_time":null,"team_h":2,"team_a":1},'
                '{"id":3,"event":3,"kickoff_time":"2025-12-07T15:00:00Z","team_h":9,"team_a":1}]')
    teams = '{"teams":[{"id":1,"name":"OLD TOWN","short_name":"OLD"},{"id":2,"name":" River ","short_name":"RIV"}]}'
    feed = spark.createDataFrame([
        (10, 5, dt.datetime(2025, 12, 1), fixtures, teams),
        (11, 5, dt.datetime(2025, 12, 1), "[]", teams),
        (12, 5, dt.datetime(2025, 12, 1), fixtures[:40], teams),
    ], "feed_id long, league_id long, fetched_at timestamp, fixtures_json string, teams_json string")
    rows = feeds.ingest_fixture_feed(feed, aliases).collect()
    assert [(r["feed_id"], r["fixture_id"], r["home_team"], r["away_team"], r["round"]) for r in rows] \
        == [(10, 1, "Old Town", "River", 3)]
    assert rows[0]["kickoff"] == dt.datetime(2025, 12, 6, 15, 0)


HTML = ("<html><body><a class='x prev' href='/en/comps/1/2023-2024/s'>Previous</a>"
        '<table class="stats_table"><thead><tr><th>Rk</th><th>Squad</th></tr></thead><tbody>'
        '<tr><th>1</th><td><a href="/en/squads/ab/2024-2025/Old-Town-Stats">Old Town</a></td></tr>'
        '<tr><th>2</th><td><a href="https://other.example/en/squads/cd/River-Stats">River</a></td></tr>'
        "</tbody></table>"
        '<table id="matchlogs_for"><thead><tr><th colspan="2">Standard</th></tr>'
        "<tr><th>Date</th><th>Sh</th></tr></thead><tbody>"
        "<tr><td>2024-08-01</td><td>1,204</td><td>extra</td></tr><tr><td>2024-08-08</td><td></td></tr>"
        "</tbody></table></body></html>")


def test_upsert_is_idempotent(spark, tiny):
    from pyspark.sql import functions as F

    from matchcast import tables

    files = tables.read(spark, tiny, "result_files", ["path", "fetched_at", "body"])
    aliases = tables.read(spark, tiny, "team_aliases", ["source", "alias", "team"])
    updates = results.ingest_results(files, aliases, keep_order=True).persist()
    store = results.current_matches(tables.deliveries(spark, tiny))
    once = results.upsert_results(store, updates).persist()
    twice = results.upsert_results(once.drop("origin"), updates)
    key = list(results.NATURAL_KEY)
    cols = [c for c in once.columns if c != "origin"]
    a = once.select(*cols).orderBy(*key, "match_id").collect()
    b = twice.select(*cols).orderBy(*key, "match_id").collect()
    assert a == b
    counts = {r["origin"]: r["count"] for r in once.groupBy("origin").count().collect()}
    assert counts.get("updated", 0) > 0
    assert once.count() == store.count() + counts.get("inserted", 0)
    assert once.filter(F.col("origin") == "inserted").filter(F.col("match_id").isNotNull()).count() == 0


def test_missing_dates_are_reported(spark, tiny, tmp_path):
    tables.read(spark, tiny, "match_results").drop("match_date").write.parquet(f"{tmp_path}/match_results.parquet")
    got = catalog.check_schema_and_dates(spark, str(tmp_path)).filter("check = 'required_columns'").first()
    assert (got.observed, got.violations, got.passed) == (15, 1, False)
