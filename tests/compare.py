"""Comparing a Spark result with reference rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("cars", "customers", "test_drive_requests", "contact_requests", "car_orders",
          "staff_accounts", "activity_logs", "lead_submissions", "admin_requests")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def _key(row):
    return tuple((0, "") if x is None else (1, repr(_norm(x))) for x in row)


def assert_same_rows(spark_df, cols: list[str], expected: list[tuple], rel: float = 1e-9):
    """Spark rows equal the expected rows as multisets, with float tolerance."""
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    gs = sorted(got, key=_key)
    es = sorted(expected, key=_key)
    for g, e in zip(gs, es):
        for name, a, b in zip(cols, g, e):
            na, nb = _norm(a), _norm(b)
            if na[0] == "num" and nb[0] == "num" and na[1] is not None and nb[1] is not None:
                assert math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=1e-6), (name, a, b, g)
            else:
                assert na == nb, (name, a, b, g, e)
