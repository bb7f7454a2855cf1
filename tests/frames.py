"""Helpers to compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["billing_usage", "query_history", "warehouses", "list_prices", "tenant_key_mapping",
          "mapping_changes", "workspaces"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "%.4g" % v))
        else:
            out.append((0, "" if v is None else str(v)))
    return out


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows, rel=1e-6, abs_tol=1e-6):
    assert list(spark_cols) == list(duck_cols), f"columns {spark_cols} != {duck_cols}"
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(spark_cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad.append((c, x, y, ra))
                break
        if len(bad) > 5:
            break
    assert not bad, f"mismatches: {bad[:5]}"


def compare_with_sql(df, folder: str, sql: str, **tol):
    cols, rows = duck(folder, sql)
    assert_same_rows(df.collect(), df.columns, cols, rows, **tol)
