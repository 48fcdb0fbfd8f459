"""Helpers to compare a Spark result with DuckDB SQL stating the expected result as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

_WIDE = decimal.Context(prec=60)

TABLES = ("payloads", "market_snapshots", "price_history", "watchlist", "landings")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("1e-9"), context=_WIDE)))
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (int, float, bool, str)):
        return v
    return str(v)


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0)
                 for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _round_for_sort(row):
    return tuple(float(f"{x:.8g}") if isinstance(x, float) else x for x in row)


def assert_same_rows(actual, expected, rel=1e-9):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} vs {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
    a_sorted = sorted(a_rows, key=lambda r: _key(_round_for_sort(r)))
    e_sorted = sorted(e_rows, key=lambda r: _key(_round_for_sort(r)))
    bad = [(x, y) for x, y in zip(a_sorted, e_sorted)
           if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
