"""Brute-force reference computations used by the tests, written as plain Python loops."""

from __future__ import annotations

import math

import duckdb
import pandas as pd


def current_matches_pdf(folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    df = con.execute(
        f"""SELECT * EXCLUDE (note, rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) rn
              FROM '{folder}/match_results.parquet') WHERE rn = 1"""
    ).fetchdf()
    return df


def home_result(row) -> float:
    o = row["outcome"]
    if o == "H":
        return 2
    if o == "D":
        return 1
    if o == "A":
        return 0
    hg, ag = row["home_goals"], row["away_goals"]
    if pd.isna(hg) or pd.isna(ag):
        return math.nan
    return 2 if hg > ag else 1 if hg == ag else 0
