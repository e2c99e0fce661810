"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = [
    "listings", "api_responses", "quote_messages", "log_records",
    "conn_registry", "conn_patches", "conn_snapshots", "job_event_log",
]


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the tables in ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((str(k), _norm(x)) for k, x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(data: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in data]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    data = [tuple(_norm(x) for x in r) for r in df.collect()]
    return df.columns, sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, duck: tuple[list[str], list[tuple]], limit: int = 5) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    cols, s = spark_rows(spark_df)
    duck_cols, d = duck[0], rows(duck[1])
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {cols} vs {list(duck_cols)}")
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs duckdb {len(d)}")
    from collections import Counter

    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    if only_s or only_d:
        problems.append(f"only in spark: {only_s}")
        problems.append(f"only in duckdb: {only_d}")
    return problems
