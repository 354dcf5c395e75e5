"""Helpers to compare Spark results with SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from shelfspark.schema import READABLE_SCHEMAS


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return norm_rows(con.execute(sql).fetchall())


def assert_same_rows(got, want, ordered: bool = False, label: str = ""):
    """Equal multisets of rows; with ``ordered`` also the same sequence."""
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    if ordered:
        for i, (g, w) in enumerate(zip(got, want)):
            assert g == w, f"{label}: row {i} is {g}, expected {w}"
    else:
        gs, ws = sorted(got, key=_key), sorted(want, key=_key)
        for g, w in zip(gs, ws):
            assert g == w, f"{label}: row {g} differs from expected {w}"


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in READABLE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
