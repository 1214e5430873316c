"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("train_lines", "test_lines", "scored_rows", "record_scores", "model_dirs", "score_requests")


def data_dir(sf: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    """Run `sql` in DuckDB with the input tables of `root` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of a pandas frame as normalized tuples in the given column order."""
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if isinstance(v, datetime):
            v = v.date() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v
        if isinstance(v, float):
            return (False, "num", round(v, 6))
        if isinstance(v, int) and not isinstance(v, bool):
            return (False, "num", float(v))
        return (v is None, type(v).__name__, v if v is not None else 0)
    return tuple(one(v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, date) and isinstance(b, date) and isinstance(a, datetime) != isinstance(b, datetime):
        as_day = [v.date() if isinstance(v, datetime) else v for v in (a, b)]
        return as_day[0] == as_day[1]
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9) -> None:
    """Assert two row lists are equal as multisets, floats within a relative tolerance."""
    assert len(spark_rows) == len(ref_rows), f"{len(spark_rows)} rows vs {len(ref_rows)} reference rows"
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"row differs:\n  spark     {x}\n  reference {y}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Column names and normalized rows of a Spark DataFrame."""
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]
