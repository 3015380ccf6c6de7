"""Compare a job's Spark result with its reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import math

import duckdb

TABLES = ("legs", "passengers", "leg_lines", "passenger_lines", "leg_feed")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def differences(spark_df, folder: str, sql: str, ordered: bool = False) -> str | None:
    """None when the results agree; otherwise a short description."""
    names, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != names:
        return f"columns {spark_df.columns} != {names}"
    if ordered:
        if [tuple(_norm(v) for v in r) for r in got] != [tuple(_norm(v) for v in r) for r in expected]:
            return f"order or rows differ: {got[:5]} vs {expected[:5]}"
        return None
    a, b = normalized(got), normalized(expected)
    if a != b:
        extra, missing = a - b, b - a
        return f"{len(got)} vs {len(expected)} rows; extra {list(extra.items())[:3]} missing {list(missing.items())[:3]}"
    return None
