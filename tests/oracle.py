"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "ticket_orders", "event_catalog", "currency_rates", "test_participants", "test_actions", "feed_sessions",
    "flat_listings", "player_accounts", "player_purchases", "venues", "company_rounds", "acquisitions",
    "people", "education",
]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, base_dir: str, sql: str, rel: float = 1e-7):
    cols, expected = duckdb_rows(base_dir, sql)
    got_rows = spark_df.select(*cols).collect()
    got = sorted([tuple(_norm(v) for v in r) for r in got_rows], key=_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{c}: {a} != {b} in {g} vs {e}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {e}"
