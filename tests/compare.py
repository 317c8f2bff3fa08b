"""Comparing a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

# Tables of a tables folder, one Parquet file each.
TABLES = ["reddit_topic", "twitter_topic", "scored_topic", "tweet_corpus", "submissions",
          "archive_objects", "mean_points", "seen_keys", "lexicon"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``root`` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(records, columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def sql_rows(con, sql: str, columns: list[str], digits: int = 9) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    records = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(records, columns, digits)


def differences(df, con, sql: str, digits: int = 9) -> list:
    """Rows in one result but not the other (empty when they agree)."""
    cols, got = spark_rows(df, digits)
    want = sql_rows(con, sql, cols, digits)
    from collections import Counter
    a, b = Counter(got), Counter(want)
    extra = list((a - b).elements())
    missing = list((b - a).elements())
    return [("spark only", r) for r in extra[:5]] + [("sql only", r) for r in missing[:5]] + (
        [("counts", len(got), len(want))] if extra or missing else [])
