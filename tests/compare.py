"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("taxi_trips", "trip_feed", "taxi_zones", "trip_codes", "transaction_history")


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _cell(v):
    """One value in a comparable form: NULLs as None, dates as datetimes, numpy as Python."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(x) for x in rec)
            for rec in frame.astype(object).itertuples(index=False, name=None)]


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, bool):
            out.append((1, str(int(x))))
        elif isinstance(x, (int, float)):
            out.append((2, f"{float(x):+.6e}"))
        else:
            out.append((3, str(x)))
    return tuple(out)


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of rows, column names equal and in order, floats within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                         list(expected.columns))
    g, e = sorted(rows_of(got), key=_key), sorted(rows_of(expected), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_same(a, b, rel) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
