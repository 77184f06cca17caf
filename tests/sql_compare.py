"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, pd.Timestamp):
        return pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same(spark_df, sql: str, data_dir, rel: float = 1e-9, abs_: float = 1e-9, min_rows: int = 0) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows; return the row count."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(_rows(got), key=_key)
    w = sorted(_rows(want), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    assert len(g) >= min_rows, f"only {len(g)} rows"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (a, b)
            elif hasattr(x, "isoformat") or hasattr(y, "isoformat"):
                assert pd.Timestamp(x) == pd.Timestamp(y), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
