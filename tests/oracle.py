"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 6):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6):
    """Order-insensitive equality of a Spark result and a pandas frame, doubles rounded."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = rows_of(got, cols, digits), rows_of(expected, cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
        if type(x) is dt.date or type(y) is dt.date:
            return str(x)[:10] == str(y)[:10]
        return str(x)[:19] == str(y)[:19]
    return x == y
