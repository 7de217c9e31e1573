"""Comparison helpers: DuckDB over the feed parquet files against Spark results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

FEED_TABLES = [
    "finwire", "hr_employees", "customer_actions", "customer_cdc", "account_cdc", "prospects", "trades",
    "trade_history", "cash_transactions", "holding_history", "watch_history", "daily_market",
]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected: list[tuple]) -> None:
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
