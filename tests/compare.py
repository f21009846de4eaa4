"""Compare a job's rows with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["extract_files", "extract_rows", "location_lookups", "dump_business", "dump_branch"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(
            dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def diff(df, data_dir: str, sql: str, limit: int = 5) -> str:
    """Empty when the job's rows equal the statement's rows as multisets."""
    cols, rows = duckdb_rows(data_dir, sql)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return f"columns missing from the job: {missing}"
    mine = Counter(spark_rows(df, cols))
    theirs = Counter(tuple(_norm(v) for v in r) for r in rows)
    if mine == theirs:
        return ""
    only_mine = list((mine - theirs).elements())[:limit]
    only_theirs = list((theirs - mine).elements())[:limit]
    return (f"{sum(mine.values())} rows vs {sum(theirs.values())}; "
            f"only in job: {only_mine}; only in SQL: {only_theirs}")
