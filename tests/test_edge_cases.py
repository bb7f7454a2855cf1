"""Small inputs for the awkward cases: price boundaries, missing prices,
empty tags, tied ranks, top-N parameters, duplicate mappings, zero totals
and empty inputs.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from meterline.operators.ranking import parse_top_n
from meterline.operators.tenants import resolve_tenants, resolve_tenants_at_usage_date
from meterline.plans import checks, insights, reports, stages
from meterline.sources import schemas
import worked_example as wx


def test_boundary_record_is_counted_twice_closed_and_once_half_open(spark):
    change = dt.datetime(2024, 1, 16)
    p = wx.prices(spark, [wx.price_row("SQL_PRO", "USD", dt.datetime(2023, 1, 1), change, "0.50"),
                          wx.price_row("SQL_PRO", "USD", change, None, "0.60")])
    u = wx.usage(spark, [wx.usage_row("b1", "SQL", "wh-1", 0, 10, None, "p1", end=change,
                                      usage_date=dt.date(2024, 1, 15))])
    closed = stages.priced_usage(u, p, wx.WINDOW).collect()
    assert len(closed) == 2 and sum(r.cost_usd for r in closed) == pytest.approx(11.0)
    half = stages.priced_usage(u, p, wx.WINDOW, bounds="half_open").collect()
    assert len(half) == 1 and half[0].cost_usd == pytest.approx(5.0)
    dc = stages.price_boundary_double_counts(u, p, wx.WINDOW).collect()
    assert dc[0].matches == 2 and dc[0].excess_cost_usd == pytest.approx(5.0)


def test_missing_effective_price_costs_zero_and_keeps_quantity(spark):
    p = wx.prices(spark, [wx.price_row("SQL_PRO", "USD", dt.datetime(2023, 1, 1), None, "0.50", effective=False)])
    u = wx.usage(spark, [wx.usage_row("m1", "SQL", "wh-1", 10, 7, None, "p1")])
    r = stages.priced_usage(u, p, wx.WINDOW).collect()[0]
    assert r.is_priced and r.cost_usd == 0.0 and r.usage_quantity == Decimal("7.000000")
    un = stages.unpriced_usage(u, p, wx.WINDOW).collect()
    assert un[0].records == 1 and float(un[0].quantity) == 7.0


def test_unpriced_sku_and_unit_mismatch(spark):
    u = wx.usage(spark, [wx.usage_row("x1", "SERVING", None, 10, 3, None, "p1", sku="GPU_THING", unit="GPU_HOUR"),
                         wx.usage_row("x2", "SQL", "wh-1", 10, 2, None, "p1", unit="GPU_HOUR")])
    rows = stages.priced_usage(u, wx.prices(spark), wx.WINDOW).collect()
    assert all((not r.is_priced) and r.unit_price is None and r.cost_usd == 0.0 for r in rows)


def test_empty_string_tag_counts_as_tagged(spark):
    u = wx.usage(spark, [wx.usage_row("e1", "SQL", "wh-1", 10, 2, "", "p1"),
                         wx.usage_row("e2", "SQL", "wh-1", 10, 2, None, "p1", tags={"Tenant": "A"})])
    tiers = {r.resolution_status: r.row_count for r in checks.tagging_hygiene(u, wx.WINDOW).collect()}
    assert tiers == {"TAG": 1, "IDENTITY_FALLBACK": 1}
    tags = {r.tenant for r in reports.tenant_cost_by_tag(u, wx.prices(spark), wx.WINDOW).collect()}
    assert tags == {"", "Untagged"}


def test_top_n_parameter():
    assert parse_top_n("ALL") is None and parse_top_n("all") is None
    assert parse_top_n("abc") == 0 and parse_top_n(25) == 25 and parse_top_n("7") == 7


def test_top_n_abc_keeps_nothing_and_ties_are_stable(spark):
    args = (wx.usage(spark), wx.prices(spark), wx.history(spark), wx.warehouses(spark), wx.WINDOW)
    assert reports.query_statement_detail(*args, top_n="abc").count() == 0
    first = [r.statement_id for r in reports.query_statement_detail(*args, top_n="2").collect()]
    again = [r.statement_id for r in reports.query_statement_detail(*args, top_n="2").collect()]
    assert first == again == ["q1", "q2"]  # q2 and q3 tie at 2.0; the smaller id wins


def test_old_warehouse_name_selects_old_row(spark):
    args = (wx.usage(spark), wx.prices(spark), wx.history(spark), wx.warehouses(spark), wx.WINDOW)
    rows = reports.query_statement_detail(*args, warehouse_names=["Old name (id:wh-1)"], top_n="all").collect()
    assert rows and all(r.warehouse_name_display == "Old name (id:wh-1)" for r in rows)


def test_two_active_mappings_duplicate_rows(spark):
    m = wx.mapping(spark, [("p2", "USER", "B", "B", dt.date(2024, 1, 1), None, None),
                           ("p2", "USER", "C", "C", dt.date(2025, 6, 1), None, "future")])
    rows = resolve_tenants(wx.usage(spark), m, wx.WINDOW.as_of).where("usage_record_id = 'u2'").collect()
    assert sorted(r.tenant_key for r in rows) == ["B", "C"]
    dated = resolve_tenants_at_usage_date(wx.usage(spark), m).where("usage_record_id = 'u2'").collect()
    assert [r.tenant_id for r in dated] == ["B"]


def test_zero_period_total_gives_null_share(spark):
    u = wx.usage(spark, [wx.usage_row("z1", "SQL", "wh-1", 10, 5, None, "p1"),
                         wx.usage_row("z2", "SQL", "wh-1", 11, -5, None, "p1")])
    rows = reports.untagged_spend(u, wx.prices(spark), wx.WINDOW, grain="Day").collect()
    assert rows[0].total_cost_in_period == 0.0 and rows[0].pct_of_total is None


def test_empty_inputs(spark):
    u = spark.createDataFrame([], schemas.BILLING_USAGE)
    h = spark.createDataFrame([], schemas.QUERY_HISTORY)
    assert checks.billing_total(u, wx.prices(spark), wx.WINDOW).collect()[0].cost_usd is None
    assert checks.orphaned_query_count(u, h, wx.WINDOW).collect()[0][0] == 0
    assert reports.warehouse_cost(u, wx.prices(spark), wx.warehouses(spark), wx.WINDOW).count() == 0
    assert reports.cost_per_query(u, wx.prices(spark), h, wx.WINDOW).count() == 0


def test_repeated_records_count_once(spark):
    rows = [wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1")] * 3
    r = reports.warehouse_cost(wx.usage(spark, rows), wx.prices(spark), wx.warehouses(spark), wx.WINDOW).collect()
    assert r[0].cost_usd == pytest.approx(10.0)


def test_reused_warehouse_id_repeats_rows(spark):
    w = wx.warehouses(spark, [("wh-1", "ws-1", "Shared", "PRO", "Small", dt.datetime(2024, 1, 5), None),
                              ("wh-1", "ws-9", "Other", "PRO", "Small", dt.datetime(2024, 1, 5), None)])
    rows = reports.warehouse_cost(wx.usage(spark), wx.prices(spark), w, wx.WINDOW, grain="Day").collect()
    assert sorted(r.warehouse_name for r in rows) == ["Other", "Shared"]
    assert all(r.cost_usd == pytest.approx(16.0) for r in rows)


def test_spend_series_fill_missing_days(spark):
    w = wx.WINDOW
    ma = insights.spend_moving_average(wx.usage(spark), wx.prices(spark), w).collect()
    assert len(ma) == 31
    by_day = {r.usage_date: r for r in ma}
    assert by_day[wx.DAY].daily_cost == pytest.approx(21.0)
    assert by_day[wx.DAY].ma7 == pytest.approx(3.0)
    fc = insights.spend_forecast(wx.usage(spark), wx.prices(spark), w).collect()
    assert len(fc) == 30 and all(r.forecast_cost >= 0 for r in fc)


def test_per_series_moving_average_and_forecast(spark):
    u, p = wx.usage(spark), wx.prices(spark)
    ma = insights.spend_moving_average(u, p, wx.WINDOW, keys=["sku_name"]).collect()
    assert len(ma) == 2 * 31
    day = {(r.sku_name, r.usage_date): r for r in ma}
    assert day[("SQL_PRO", wx.DAY)].daily_cost == pytest.approx(16.0)
    assert day[("JOBS_STANDARD", wx.DAY)].ma7 == pytest.approx(5.0 / 7)
    fc = insights.spend_forecast(u, p, wx.WINDOW, keys=["sku_name"]).collect()
    assert len(fc) == 2 * 30
    with pytest.raises(ValueError):
        reports.cost_per_query(u, p, wx.history(spark), wx.WINDOW, hour_from="middle")


def test_current_rate_total_counts_every_currency_unless_one_is_given(spark):
    p = wx.prices(spark, [wx.price_row("SQL_PRO", "USD", dt.datetime(2023, 1, 1), None, "0.50"),
                          wx.price_row("SQL_PRO", "EUR", dt.datetime(2023, 1, 1), None, "0.40")])
    u = wx.usage(spark)
    assert checks.billing_total(u, p, wx.WINDOW).first().cost_usd == pytest.approx(28.8)
    assert checks.billing_total(u, p, wx.WINDOW, currency="USD").first().cost_usd == pytest.approx(16.0)


def test_resolver_display_name_falls_back_along_the_tiers(spark):
    m = wx.mapping(spark, [("p2", "USER", "B", None, dt.date(2024, 1, 1), None, None),
                           ("p3", "USER", "C", "Tenant C", dt.date(2024, 1, 1), dt.date(2024, 1, 31), None)])
    rows = {r.usage_record_id: (r.tenant_key, r.tenant_display_name, r.resolution_method)
            for r in resolve_tenants(wx.usage(spark), m, wx.WINDOW.as_of).collect()}
    assert rows["u2"] == ("B", "p2", "MAPPING")          # mapped, no tenant name: shows run_as
    assert rows["u3"] == ("p3", "p3", "FALLBACK_IDENTITY")  # mapping ended on as_of: not active
    assert rows["u4"] == ("Unattributable", "Unattributable", "UNATTRIBUTABLE")
