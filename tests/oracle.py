"""Test helper: compare a Spark result with a DuckDB query of the expected result over the same Parquet tables.

DuckDB runs in-process over the small test tables only.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows, digits: int = 9) -> list:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def duckdb_rows(sql: str, root: str, tables: list[str] | None = None):
    import duckdb
    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(root) if f.endswith(".parquet")]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, sql: str, root: str, digits: int = 9) -> tuple[bool, str]:
    """Order-insensitive multiset comparison of rows (columns by position)."""
    cols, ref = duckdb_rows(sql, root)
    got = spark_df.collect()
    a, b = normalized_rows(got, digits), normalized_rows(ref, digits)
    if len(spark_df.columns) != len(cols):
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    if a == b:
        return True, f"{len(a)} rows equal"
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return False, f"spark {len(a)} rows, expected {len(b)} rows; only spark: {only_a}; only expected: {only_b}"
