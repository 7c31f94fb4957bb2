"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLE_NAMES = ("vehicle_sales", "inventory_counts", "expense_records", "product_catalog")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", v)
    if isinstance(v, float):
        return ("flt", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (type(v).__name__, v)


def _sort_part(x):
    if x is None:
        return (0, "")
    if x[0] == "num":
        return (1, repr(float(x[1])))
    if x[0] == "flt":
        return (1, format(float(x[1]), ".6e"))
    return (1, repr(x))


def _key(row):
    return tuple(_sort_part(x) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if a[0] == "flt" or b[0] == "flt":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return a == b


def rows_equal(got, want, rel: float = 1e-9) -> tuple[bool, str]:
    g = sorted((tuple(None if x is None else _norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(None if x is None else _norm(x) for x in r) for r in want), key=_key)
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: {a} != {b}"
    return True, ""


def check(df, sql: str, tables_dir: str, rel: float = 1e-9):
    want_con = duck(tables_dir)
    want = want_con.execute(sql).fetchall()
    cols = [d[0] for d in want_con.description]
    assert cols == df.columns, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(got, want, rel)
    assert ok, msg
