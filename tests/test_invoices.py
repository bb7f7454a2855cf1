"""Issued invoices stay as they are, whatever arrives later."""

import datetime as dt

import worked_example as wx
from meterline.plans.invoices import issue_invoices
from meterline.session import scratch_path

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def usage_row(rid, quantity, used, arrived, tag="A"):
    row = wx.usage_row(rid, "SQL", "wh-1", 10, quantity, tag, "p1", end=wx.ts(10, 0, used), usage_date=used)
    return (*row[:9], arrived, *row[10:])


def invoices(df):
    return sorted((r.invoice_month, r.tenant, r.current_usd, r.adjustment_usd, r.total_usd) for r in df.collect())


def test_late_rows_never_change_a_past_invoice(spark):
    ledger = scratch_path(spark, "test-invoices")
    rows = [usage_row("u1", 20, dt.date(2024, 1, 10), dt.date(2024, 1, 11)), usage_row("u2", 4, dt.date(2024, 1, 31), dt.date(2024, 2, 1), None)]
    run = lambda as_of, prices=None: invoices(issue_invoices(wx.usage(spark, rows), wx.prices(spark, prices), ledger, as_of))
    january = (JAN, "A", 10.0, 0.0, 10.0)
    assert run(dt.date(2024, 2, 5)) == [january, (FEB, "Untagged", 0.0, 2.0, 2.0)]
    assert [r.invoice_month for r in spark.read.parquet(ledger).collect()] == [JAN]  # February was provisional
    # A retraction arrives in February; a record turns up with a date of arrival in January.
    rows += [usage_row("u3", -6, dt.date(2024, 1, 10), dt.date(2024, 2, 7)), usage_row("u4", 2, dt.date(2024, 1, 12), dt.date(2024, 1, 13)),
             usage_row("u5", 8, dt.date(2024, 2, 9), dt.date(2024, 2, 9)), usage_row("u5", 8, dt.date(2024, 2, 9), dt.date(2024, 2, 9))]
    february = [(FEB, "A", 4.0, -2.0, 2.0), (FEB, "Untagged", 0.0, 2.0, 2.0)]
    assert run(dt.date(2024, 3, 1)) == [january, *february]
    assert run(dt.date(2024, 3, 1)) == [january, *february]
    assert spark.read.parquet(ledger).count() == 3
    # A corrected price is settled in the next month.
    dearer = [wx.price_row("SQL_PRO", "USD", dt.datetime(2023, 1, 1), None, "1.00")]
    assert run(dt.date(2024, 3, 2), dearer) == [january, *february, (MAR, "A", 0.0, 12.0, 12.0), (MAR, "Untagged", 0.0, 2.0, 2.0)]


def test_no_usage(spark):
    assert issue_invoices(wx.usage(spark).where("false"), wx.prices(spark), scratch_path(spark, "test-no-invoices"), FEB).count() == 0
