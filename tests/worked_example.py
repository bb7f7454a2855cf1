"""A small hand-checked scenario, built row by row (made-up ids and names).

Everything happens on 2024-01-10 in workspace ws-1 on warehouse wh-1
(``Shared``, PRO, Small).  Two open USD prices: SQL_PRO 0.50 and
JOBS_STANDARD 0.10.  One active mapping sends principal p2 to tenant B.
"""

import datetime as dt
from decimal import Decimal

from meterline.sources import schemas
from meterline.window import ReportWindow

WINDOW = ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 1, 31))
DAY = dt.date(2024, 1, 10)


def ts(h, m=0, day=DAY):
    return dt.datetime(day.year, day.month, day.day, h, m)


def usage_row(rid, product, wid, end_h, qty, tag, run_as, sku=None, unit="DBU", end=None, start=None,
              usage_date=DAY, tags=None):
    end = end or ts(end_h)
    start = start or (end - dt.timedelta(hours=1))
    sku = sku or ("SQL_PRO" if product == "SQL" else "JOBS_STANDARD")
    if tags is None:
        tags = {"tenant": tag} if tag is not None else {}
    return (rid, "ws-1", "ORIGINAL", sku, unit, Decimal(str(qty)), start, end, usage_date, usage_date,
            product, (wid, None, None, None), (run_as,), tags)


def usage(spark, rows=None):
    rows = rows or [
        usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1"),
        usage_row("u2", "SQL", "wh-1", 11, 8, None, "p2"),
        usage_row("u3", "SQL", "wh-1", 12, 4, None, "p3"),
        usage_row("u4", "JOBS", None, 12, 50, None, None),
    ]
    return spark.createDataFrame(rows, schemas.BILLING_USAGE)


def query_row(sid, start, status, tag, by, task_ms, exec_ms, wid="wh-1", source=None, cache=False,
              queue=None, spill=0, text="select 1"):
    source = source or ((None,), None, None, None, None, None)
    tags = {"tenant": tag} if tag is not None else {}
    return (sid, "ws-1", (wid,), by, status, "editor", cache, text, start,
            start + dt.timedelta(seconds=1), start + dt.timedelta(minutes=5), 1000, exec_ms, task_ms,
            queue, 10, 1, 100, 0, spill, source, tags)


def history(spark, rows=None):
    rows = rows or [
        query_row("q1", ts(10, 5), "FINISHED", "A", "p1", 600, 100),
        query_row("q2", ts(10, 20), "FINISHED", None, "p2", None, 200),
        query_row("q3", ts(10, 40), "FAILED", None, "p2", 200, 50),
        query_row("q4", ts(12, 10), "FINISHED", "A", "p1", 0, 5),
        query_row("q5", ts(14, 0), "FINISHED", None, "p3", 100, 40),
    ]
    return spark.createDataFrame(rows, schemas.QUERY_HISTORY)


def price_row(sku, currency, start, end, price, unit="DBU", effective=True):
    p = Decimal(str(price))
    return (sku, unit, currency, start, end, (p, (p,) if effective else None))


def prices(spark, rows=None):
    rows = rows or [
        price_row("SQL_PRO", "USD", dt.datetime(2023, 1, 1), None, "0.50"),
        price_row("JOBS_STANDARD", "USD", dt.datetime(2023, 1, 1), None, "0.10"),
    ]
    return spark.createDataFrame(rows, schemas.LIST_PRICES)


def warehouses(spark, rows=None):
    rows = rows or [
        ("wh-1", "ws-1", "Old name", "PRO", "X-Small", dt.datetime(2023, 6, 1), None),
        ("wh-1", "ws-1", "Shared", "PRO", "Small", dt.datetime(2024, 1, 5), None),
    ]
    return spark.createDataFrame(rows, schemas.WAREHOUSES)


def mapping(spark, rows=None):
    rows = rows or [("p2", "USER", "B", "Tenant B", dt.date(2024, 1, 1), None, None)]
    return spark.createDataFrame(rows, schemas.TENANT_KEY_MAPPING)
