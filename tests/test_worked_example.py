"""The hand-checked scenario: every report gives the answer worked out on paper."""

import datetime as dt

import pytest

from meterline.operators.tenants import resolve_tenants
from meterline.plans import checks, reports
import worked_example as wx


@pytest.fixture(scope="module")
def t(spark):
    class T:
        usage = wx.usage(spark)
        history = wx.history(spark)
        prices = wx.prices(spark)
        warehouses = wx.warehouses(spark)
        mapping = wx.mapping(spark)
    return T


def approx(x):
    return pytest.approx(x, rel=1e-9, abs=1e-9)


def test_warehouse_cost(t):
    rows = reports.warehouse_cost(t.usage, t.prices, t.warehouses, wx.WINDOW, grain="Day").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.warehouse_name, r.warehouse_type, r.warehouse_size, r.wh_status) == ("Shared", "PRO", "Small", "Active")
    assert r.cost_usd == approx(16.0) and float(r.dbus) == 32.0


def test_tenant_cost_by_tag_top_one(t):
    rows = {(r.tenant, r.is_tagged): r for r in
            reports.tenant_cost_by_tag(t.usage, t.prices, wx.WINDOW, grain="Day", top_n_tenants=1).collect()}
    assert set(rows) == {("Untagged", 0), ("Other (not top-N)", 1)}
    assert rows[("Untagged", 0)].cost_usd == approx(11.0) and float(rows[("Untagged", 0)].dbus) == 62.0
    assert rows[("Other (not top-N)", 1)].cost_usd == approx(10.0)
    assert float(rows[("Other (not top-N)", 1)].dbus) == 20.0


def test_tenant_cost_by_query_share(t):
    rows = {r.tenant_key: r for r in reports.tenant_cost_by_query_share(
        t.usage, t.prices, t.history, t.warehouses, wx.WINDOW, grain="Day").collect()}
    assert set(rows) == {"A", "p2"}
    assert rows["A"].cost_usd == approx(7.5) and rows["A"].dbus == approx(15.0) and rows["A"].total_queries == 1
    assert rows["p2"].cost_usd == approx(2.5) and rows["p2"].dbus == approx(5.0)
    mapped = {r.tenant_key: r.resolution_method for r in reports.tenant_cost_by_query_share(
        t.usage, t.prices, t.history, t.warehouses, wx.WINDOW, grain="Day", mapping=t.mapping).collect()}
    assert mapped == {"A": "QUERY_TAG", "B": "MAPPING"}


def test_cost_per_query(t):
    rows = {r.statement_id: r.query_attributed_dollars_estimation
            for r in reports.cost_per_query(t.usage, t.prices, t.history, wx.WINDOW).collect()}
    assert rows == {"q1": approx(6.0), "q2": approx(2.0), "q3": approx(2.0), "q4": approx(0.0)}


def test_query_statement_detail_by_tenant(t):
    rows = reports.query_statement_detail(t.usage, t.prices, t.history, t.warehouses, wx.WINDOW,
                                          discount=0.25, top_n="all", top_n_dimension="Tenant").collect()
    got = {r.statement_id: (r.cost_rank, round(r.query_attributed_dollars_with_discount, 6)) for r in rows}
    assert got == {"q1": (1, 4.5), "q4": (1, 0.0), "q2": (2, 1.5), "q3": (2, 1.5)}
    widths = {r.statement_id: r.allocated_dollars_bar_html for r in rows}
    assert "width:100.0%" in widths["q1"] and "width:0.0%" in widths["q4"]
    assert "width:33.33%" in widths["q2"]
    assert all(r.warehouse_name_display == "Shared (id:wh-1)" for r in rows)


def test_untagged_spend(t):
    rows = {r.resolution_method: r for r in reports.untagged_spend(t.usage, t.prices, wx.WINDOW, grain="Day").collect()}
    assert rows["TAG"].cost_usd == approx(10.0) and rows["TAG"].pct_of_total == 47.62
    assert rows["IDENTITY_FALLBACK"].cost_usd == approx(6.0) and rows["IDENTITY_FALLBACK"].pct_of_total == 28.57
    assert rows["UNATTRIBUTABLE"].cost_usd == approx(5.0) and rows["UNATTRIBUTABLE"].pct_of_total == 23.81


def test_serverless_vs_classic(t):
    r = reports.serverless_vs_classic(t.usage, t.prices, t.history, t.warehouses, wx.WINDOW,
                                      rate_per_node_hour=2.0).collect()[0]
    assert (r.node_count, r.billed_hours, r.active_query_hours, r.estimated_idle_hours) == (5, 3, 3, 0)
    assert r.estimated_vm_cost_usd == 30.0 and r.total_estimated_cost_usd == 46.0


def test_resolver_tiers(t):
    rows = {r.usage_record_id: (r.tenant_key, r.resolution_method)
            for r in resolve_tenants(t.usage, t.mapping, wx.WINDOW.as_of).collect()}
    assert rows == {"u1": ("A", "TAG"), "u2": ("B", "MAPPING"), "u3": ("p3", "FALLBACK_IDENTITY"),
                    "u4": ("Unattributable", "UNATTRIBUTABLE")}


def test_reconcile_explains_gap(t):
    r = checks.reconcile_allocation(t.usage, t.prices, t.history, wx.WINDOW).collect()[0]
    assert r.billed_usd == approx(16.0) and r.allocated_usd == approx(10.0)
    assert r.idle_usd == approx(4.0) and r.zero_weight_usd == approx(2.0)
    assert r.gap_pct == 37.5 and r.passed is False
    assert r.current_rate_usd == 16.0


def test_tagging_hygiene(t):
    rows = {r.resolution_status: (r.row_count, r.pct_rows) for r in checks.tagging_hygiene(t.usage, wx.WINDOW).collect()}
    assert rows == {"TAG": (1, 25.0), "IDENTITY_FALLBACK": (2, 50.0), "UNATTRIBUTABLE": (1, 25.0)}


def test_orphans_and_tag_coverage(t):
    assert checks.orphaned_query_count(t.usage, t.history, wx.WINDOW).collect()[0][0] == 1
    rows = {r.resolution: (r.query_count, r.pct_queries) for r in checks.query_tag_coverage(t.history, wx.WINDOW).collect()}
    assert rows == {"QUERY_TAG": (2, 50.0), "FALLBACK_IDENTITY": (2, 50.0)}


@pytest.mark.parametrize("grain,key", [("Week", "2024-01-08"), ("Month", "2024-01-01"),
                                       ("Quarter", "2024-01-01"), ("Year", "2024-01-01"), ("Day", "2024-01-10")])
def test_period_grains(t, grain, key):
    rows = reports.warehouse_cost(t.usage, t.prices, t.warehouses, wx.WINDOW, grain=grain).collect()
    assert [str(r.time_key) for r in rows] == [key]
    assert rows[0].cost_usd == approx(16.0)


def test_a_second_mapping_takes_no_cost_from_others(spark, t):
    day = dt.date(2024, 1, 1)
    m = wx.mapping(spark, [("p2", "USER", "B", None, day, None, None), ("p2", "USER", "C", None, day, None, None)])
    share = lambda m: {r.tenant_key: r.cost_usd for r in reports.tenant_cost_by_query_share(t.usage, t.prices, t.history, t.warehouses, wx.WINDOW, mapping=m).collect()}
    assert share(m) == share(t.mapping) == {"A": approx(7.5), "B": approx(2.5)}


def test_amounts_that_cancel_out_have_no_shares(spark):
    rows = [wx.usage_row(f"u{i}", "SQL", "wh-1", 10, qty, tag, "p1") for i, (qty, tag) in enumerate([(0.2, "A"), (0.4, None), (-0.6, None)])]
    found = reports.untagged_spend(wx.usage(spark, rows), wx.prices(spark), wx.WINDOW).collect()
    assert len(found) == 2 and all(r.total_cost_in_period == 0 and r.pct_of_total is None for r in found)


def test_prices_keep_all_their_digits(spark):
    from decimal import Decimal
    from meterline.operators.pricing import normalize_prices, price_usage
    prices = wx.prices(spark, [wx.price_row("SQL_PRO", "USD", dt.datetime(2023, 1, 1), None, "1.000000000000400001")])
    usage = wx.usage(spark, [wx.usage_row("u1", "SQL", "wh-1", 10, 1000, "A", "p1")])
    assert price_usage(usage, normalize_prices(prices, wx.WINDOW.as_of)).first().cost == Decimal("1000.000000000400001")


def test_all_groups_are_ranked_after_a_file_was_replaced(spark):
    from meterline.operators.ranking import rank_groups
    from meterline.session import scratch_path
    path = scratch_path(spark, "ranked")
    for groups in (3, 10):
        spark.range(groups).selectExpr("id as g", "id * 2.0 as v").coalesce(1).write.mode("overwrite").parquet(path)
        assert sorted(r.cost_rank for r in rank_groups(spark.read.parquet(path), "g", "v", "all").collect()) == list(range(1, groups + 1))
