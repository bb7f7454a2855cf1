"""The daily run: a second run recomputes what changed and ends like a run from nothing."""

import datetime as dt

import pytest

import worked_example as wx
from meterline.operators.pricing import normalize_prices, price_changes

D10, D20, D22 = (dt.date(2024, 1, d) for d in (10, 20, 22))
REPORTS = ["warehouse_cost", "tenant_cost_by_tag", "tenant_cost_by_query_share", "query_statement_detail", "untagged_spend",
           "serverless_vs_classic", "self_check_report"]


def export(spark, raw, name, rows):
    rows.coalesce(1).write.mode("append").parquet(f"{raw}/{name}.parquet")


def on(day, rid, hour=10, **kw):
    return wx.usage_row(rid, "SQL", "wh-1", hour, 20, "A", "p1", end=wx.ts(hour, 0, day), usage_date=day, **kw)


def contents(spark, steps):
    """Reports and stored tables by step, rows in order and numbers rounded."""
    tidy = lambda v: round(v, 9) if isinstance(v, float) else v
    return {r.step: sorted(repr({c: tidy(v) for c, v in row.asDict().items()}) for row in spark.read.parquet(r.location).collect())
            for r in steps if r.step in REPORTS or r.step in ("price_usage", "allocate_costs")}


def test_price_changes_are_netted(spark):
    t = lambda d: dt.datetime(2024, 1, d)
    old = wx.prices(spark, [wx.price_row("A", "USD", t(1), None, "1"), wx.price_row("B", "USD", t(1), None, "1"), wx.price_row("C", "USD", t(1), t(9), "1")])
    new = wx.prices(spark, [wx.price_row("A", "USD", t(1), t(5), "1"), wx.price_row("A", "USD", t(5), None, "1"), wx.price_row("B", "USD", t(1), t(5), "1"),
                            wx.price_row("B", "USD", t(5), None, "2"), wx.price_row("C", "EUR", t(1), None, "1")])
    found = price_changes(*(normalize_prices(p, dt.date(2024, 1, 30)) for p in (old, new)))
    tick = dt.timedelta(microseconds=1)
    # Both intervals of A hold at the moment of their border, so only that moment costs more.
    assert sorted((r.sku_name, r.changed_from, r.changed_to, float(r.change)) for r in found.collect()) == [
        ("A", t(5), t(5), 1.0), ("B", t(5), t(5), 2.0), ("B", t(5) + tick, t(31), 1.0), ("C", t(1), t(9), -1.0)]
