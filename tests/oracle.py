"""Compare a Spark DataFrame with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tests.conftest import TABLES


def duck_connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in row) for row in df.collect()]


def assert_same(df, folder: str, sql: str) -> int:
    cols, got = spark_rows(df)
    ecols, exp = duck(folder, sql)
    assert sorted(cols) == sorted(ecols), (cols, ecols)
    idx = [ecols.index(c) for c in cols]
    exp = [tuple(norm(r[i]) for i in idx) for r in exp]
    got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"first difference: spark {a} vs sql {b}"
    return len(got)
