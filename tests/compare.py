"""Row comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "asset_history",
    "asset_delta",
    "rating_log",
    "source_claims",
    "source_ranking",
    "cust_versions",
    "history_lines",
    "orders",
)


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, decimal.Decimal(v).normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, decimal.Decimal(repr(v)).normalize())
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return (4, dt.datetime(v.year, v.month, v.day))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (7, str(v))


def normalize(rows, columns) -> list:
    return sorted(tuple(_norm(r[c]) for c in columns) for r in rows)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[dict], list[str]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    con.close()
    return rows, cols


def spark_rows(df) -> tuple[list[dict], list[str]]:
    return [r.asDict(recursive=True) for r in df.collect()], df.columns


def diff(df, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when the multisets of rows are equal, else a short description of the difference."""
    srows, scols = spark_rows(df)
    drows, dcols = duck_rows(sql, tables_dir)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    a = normalize(srows, scols)
    b = normalize([{s: r[d] for s, d in zip(scols, dcols)} for r in drows], scols)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:limit]
    only_d = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only in spark: {only_s}; only in sql: {only_d}"
