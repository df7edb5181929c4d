"""Compares Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

SOURCE_TABLES = [
    "trade_blotter",
    "daily_nop_snapshot",
    "ledger_messages",
    "alert_candidates",
    "alert_state",
    "alert_events",
    "public_holidays",
    "eod_positions",
]


def duck(source_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=_sort_key)


def sql_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duck(source_dir)
    out = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    return sorted(out, key=_sort_key)


def assert_matches_sql(df, source_dir: str, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(source_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark     {g}\n reference {w}"
