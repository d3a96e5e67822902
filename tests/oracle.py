"""Compare Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "trending_rows", "category_files", "feed_responses", "page_fetches", "article_exports",
    "pdf_pages", "lexicon_lemmas", "lexicon_exceptions", "stop_words",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, float(f"{v:.{places}g}"))
    if isinstance(v, decimal.Decimal):
        return (1, float(f"{float(v):.{places}g}"))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(f"{float(v):.{places}g}")) if abs(v) < 2**53 else (1, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, places) for x in v))
    return (5, str(v))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def same_multiset(a_rows, b_rows, places: int = 10) -> tuple[bool, str]:
    a = sorted(tuple(_norm(v, places) for v in r) for r in a_rows)
    b = sorted(tuple(_norm(v, places) for v in r) for r in b_rows)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, oracle {len(b)} rows; only spark: {only_a}; only oracle: {only_b}"
