"""Compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FLIGHT_TABLES = ("polls", "listings", "airports", "airlines", "landed_files", "departure_history", "arrival_history")
SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "flightfold")


def duckdb_sql(module_dir: str, name: str) -> str:
    with open(os.path.join(SQL_DIR, module_dir, f"{name}.sql")) as f:
        return f.read()


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FLIGHT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, data_dir: str, sql: str, columns: list[str] | None = None) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got_df = df.select(*(columns or cols))
    got = [tuple(r) for r in got_df.collect()]
    assert list(got_df.columns) == list(columns or cols)
    e, g = canon(expected), canon(got)
    if e != g:
        es, gs = set(e), set(g)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(
            f"rows differ: expected {len(e)}, got {len(g)}\nmissing: {missing}\nextra: {extra}"
        )
