"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["raw_orders", "raw_customers", "catalog_feeds", "ref_cities", "customer_updates"]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def coarse(v):
    v = norm(v)
    return float(f"{v:.4g}") if isinstance(v, float) else v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return norm(a) == norm(b)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    cols, expected = duck(tables_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]

    def key(r):
        return tuple(repr(coarse(v)) for v in r)

    got_sorted, exp_sorted = sorted(got, key=key), sorted(expected, key=key)
    bad = [(g, e) for g, e in zip(got_sorted, exp_sorted) if not all(close(x, y) for x, y in zip(g, e))]
    if len(got) != len(expected) or bad:
        a = Counter(key(r) for r in got)
        b = Counter(key(r) for r in expected)
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {list((a - b).elements())[:5]}; "
                             f"only in SQL: {list((b - a).elements())[:5]}; first mismatches: {bad[:3]}")
