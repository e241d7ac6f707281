"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tillroll.sources.schemas import SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        if os.path.exists(path := f"{data_dir}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, "", 0.0))
        elif x[0] == "f":
            out.append((1, "", round(x[1], 6)))
        else:
            out.append((1, repr(x), 0.0))
    return tuple(out)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(left, right) -> tuple[bool, str]:
    l = sorted(([None if x is None else _norm(x) for x in r] for r in left), key=_key)
    r = sorted(([None if x is None else _norm(x) for x in r] for r in right), key=_key)
    if len(l) != len(r):
        return False, f"row counts differ: spark {len(l)} vs duckdb {len(r)}"
    for a, b in zip(l, r):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs duckdb {b}"
    return True, ""


def assert_matches(df, sql: str, data_dir: str) -> None:
    expected = duck(data_dir).execute(sql).fetchall()
    actual = [tuple(r) for r in df.collect()]
    ok, why = rows_equal(actual, expected)
    assert ok, why
