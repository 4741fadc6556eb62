"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["homes", "readings", "messages", "log_lines", "points", "purge_requests", "trial_readings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, oracle_rows, columns=None):
    a = normalise(spark_rows)
    b = normalise(oracle_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = sorted(sa - sb, key=repr)[:5]
        only_b = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} oracle rows; columns={columns}\n"
            f"only in job: {only_a}\nonly in oracle: {only_b}"
        )
