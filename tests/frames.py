"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "landing_files", "quote_files", "raw_tweets", "raw_posts", "tweet_labels", "sentiment_lexicon",
    "collector_files", "store_export", "deletion_notices", "saved_searches",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables registered as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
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
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def _close(a, b, rel: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _coarse(row: tuple) -> tuple:
    return tuple(None if isinstance(v, float) else (_coarse(v) if isinstance(v, tuple) else v) for v in row)


def same(left: Counter, right: Counter, rel: float = 1e-6) -> bool:
    """Equal multisets, floats compared with a relative tolerance."""
    if left == right:
        return True
    if sum(left.values()) != sum(right.values()):
        return False
    groups: dict = {}
    for row, n in (left - right).items():
        groups.setdefault(_coarse(row), [[], []])[0].extend([row] * n)
    for row, n in (right - left).items():
        groups.setdefault(_coarse(row), [[], []])[1].extend([row] * n)
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        pool = list(b)
        for row in a:
            hit = next((i for i, other in enumerate(pool) if _close(row, other, rel)), None)
            if hit is None:
                return False
            pool.pop(hit)
    return True


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"spark-only {sum((left - right).values())}: {only_l}\nsql-only {sum((right - left).values())}: {only_r}"
