"""Comparing a Spark result with its expected-result SQL in DuckDB, order-insensitively."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["amenities", "amenity_groups", "rating_places", "probes", "map_lines", "map_documents"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, np.floating):
        v = float(v)
    if isinstance(v, np.integer):
        v = int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()[:19]
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()[:19]
    if isinstance(v, datetime.date):
        return v.isoformat() + "T00:00:00"
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in pdf[columns].itertuples(index=False)), key=repr)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    """Rows of a Spark result with timestamps as UTC, via collect (no pandas
    conversion, which would apply the session time zone)."""
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(norm(v) for v in r))
    return sorted(out, key=repr)


def assert_same(df, con, sql: str) -> None:
    ref = con.sql(sql).df()
    assert sorted(df.columns) == sorted(ref.columns), (df.columns, list(ref.columns))
    cols = list(df.columns)
    got = spark_rows(df, cols)
    exp = rows_of(ref, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp, (set(got) - set(exp), set(exp) - set(got))
