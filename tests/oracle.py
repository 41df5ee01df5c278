"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "topic_records",
    "text_lines",
    "roster_lines",
    "cell_store",
    "counter_registrations",
    "consumer_commits",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", 0)
    return (type(v).__name__, v)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql: str):
    """Same column names and the same multiset of rows."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(_norm(v) for v in r) for r in spark_rows(spark_df))
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    assert sum(got.values()) == sum(want.values()), (
        f"{sum(got.values())} rows, expected {sum(want.values())}"
    )
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    assert not extra and not missing, f"unexpected {extra}, missing {missing}"
