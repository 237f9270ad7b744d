"""Comparison helpers: DuckDB views over a table folder and order-free row lists."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v.replace(tzinfo=None))
    if isinstance(v, np.ndarray):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows of ``df`` normalised (NaN as null, floats to 6 places) and sorted."""
    out = [tuple(norm(x) for x in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows(df.toPandas())
