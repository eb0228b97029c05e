"""Comparing a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("gps_points", "gpx_files", "fit_records")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm_value(x) for x in v)
    return v


def _flatten(v) -> list:
    out = []
    for x in v:
        out.extend(_flatten(x) if isinstance(x, tuple) else [x])
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v) if isinstance(v, tuple) else v) for v in row)


def assert_same_bag(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal as bags of rows, floats within tolerance, nulls equal to nulls and NaN."""
    columns = list(spark_df.columns)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in columns], (list(expected.columns), columns)
    got = sorted(rows_of(spark_df.toPandas(), columns), key=_key)
    exp = sorted(rows_of(expected.set_axis(columns, axis=1), columns), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if isinstance(a, tuple) and isinstance(b, tuple):
                flat_a, flat_b = _flatten(a), _flatten(b)
                assert len(flat_a) == len(flat_b), (c, len(flat_a), len(flat_b))
                assert all(x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol))
                           for x, y in zip(flat_a, flat_b)), (c, g[:1], e[:1])
                continue
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is None and b is None, (c, g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert a == b, (c, g, e)
