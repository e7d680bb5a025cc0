"""Comparison helpers for the tests."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, keys, tol: float = 1e-9):
    """Same rows on ``keys``, every column equal (floats within ``tol``, nulls as nulls)."""
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    g = got.sort_values(list(keys)).reset_index(drop=True)
    e = exp[got.columns].sort_values(list(keys)).reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), e[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (c, i, a, b, g.iloc[i].to_dict())
            elif isinstance(a, float) or isinstance(b, float):
                assert abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b))), (c, i, a, b)
            elif hasattr(a, "year") and hasattr(b, "year"):
                assert str(a)[:10] == str(b)[:10] or a == b, (c, i, a, b)
            else:
                assert a == b, (c, i, a, b, g.iloc[i].to_dict())
