"""Compare a Spark result with a SQL statement run in DuckDB.

Used by the test suite: both sides are brought to plain Python values
(Decimal, float, datetime, date, str, int) and compared as multisets, so
row order only matters where a test asks for it.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

from pyspark.sql import DataFrame

from encore.sources.store import TABLE_NAMES, table_path


def duckdb_rows(sql: str, folder: str, tables=TABLE_NAMES):
    """Run `sql` in an in-process DuckDB with each store table as a view."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        p = table_path(folder, t)
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_report(spark_df: DataFrame, sql: str, folder: str, ordered: bool = False) -> str | None:
    """None when both sides agree; otherwise a short description."""
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in expected]
        return None if a == b else f"order/content differs: first spark {a[:3]} vs sql {b[:3]}"
    a, b = normalize(got), normalize(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:3]
    missing = list((b - a).elements())[:3]
    return f"{len(got)} vs {len(expected)} rows; spark-only {extra}; sql-only {missing}"
