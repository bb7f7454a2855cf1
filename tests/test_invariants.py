"""Properties that must hold on the real tables: shares add up to their pool,
billed cost is allocated plus idle plus zero-weight cost, tenant totals do
not depend on N, and results do not depend on the partitioning."""

import pytest
from pyspark.sql import functions as F

from meterline.operators.allocation import (
    priced_warehouse_usage, statement_attributes, tenant_hour_allocation, warehouse_hour_pools,
    warehouse_statements,
)
from meterline.plans import checks, reports
from meterline.sources.tables import Tables
from meterline.window import DEFAULT_WINDOW as W


@pytest.fixture(scope="module")
def t(spark, sf_dir):
    return Tables(spark, sf_dir)


def test_allocations_sum_to_pool(t):
    pools = warehouse_hour_pools(priced_warehouse_usage(t.usage, t.prices, W.as_of, W.start, W.end))
    stmts = statement_attributes(warehouse_statements(t.history, W.start, W.end, finished_only=True,
                                                      columns=["executed_by", "query_tags"]))
    alloc = tenant_hour_allocation(stmts, pools)
    per_hour = alloc.groupBy("warehouse_id", F.col("query_hour").alias("usage_hour")).agg(
        F.sum("allocated_cost_usd").alias("a"), F.sum("allocated_dbus").alias("d"))
    j = per_hour.join(pools, ["warehouse_id", "usage_hour"]).collect()
    assert j
    for r in j:
        assert r.a == pytest.approx(r.hour_cost_usd, rel=1e-9, abs=1e-9)
        assert r.d == pytest.approx(float(r.hour_dbus), rel=1e-9, abs=1e-9)


def test_billed_is_allocated_plus_idle_plus_zero_weight(t):
    r = checks.reconcile_allocation(t.usage, t.prices, t.history, W).collect()[0]
    assert r.billed_usd == pytest.approx(r.allocated_usd + r.idle_usd + r.zero_weight_usd)
    assert r.billed_usd > 0 and r.idle_usd > 0


def test_tag_totals_independent_of_n_and_equal_untagged_spend(t):
    def total(df):
        return df.agg(F.sum("cost_usd")).first()[0]
    a = total(reports.tenant_cost_by_tag(t.usage, t.prices, W, top_n_tenants=3))
    b = total(reports.tenant_cost_by_tag(t.usage, t.prices, W, top_n_tenants=50))
    c = total(reports.untagged_spend(t.usage, t.prices, W))
    assert a == pytest.approx(b) == pytest.approx(c)


def test_tenant_filter_leaves_statement_cost_unchanged(t):
    all_rows = reports.query_statement_detail(t.usage, t.prices, t.history, t.warehouses, W, top_n="all")
    some = all_rows.select("tenant_key").where("tenant_key is not null").limit(1).first()[0]
    one = reports.query_statement_detail(t.usage, t.prices, t.history, t.warehouses, W, top_n="all",
                                         tenant_keys=[some])
    a = {r.statement_id: r.query_attributed_dollars_estimation for r in
         all_rows.where(F.col("tenant_key") == some).collect()}
    b = {r.statement_id: r.query_attributed_dollars_estimation for r in one.collect()}
    assert a == b and a


def test_results_do_not_depend_on_partitioning(spark, t):
    def run():
        return sorted((r.statement_id, round(r.query_attributed_dollars_estimation, 9))
                      for r in reports.cost_per_query(t.usage, t.prices, t.history, W).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = run()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_chargeback_statement_accounts_for_the_whole_bill(t):
    from meterline.plans import insights
    stmt = insights.tenant_chargeback_statement(t.usage, t.prices, t.history, W)
    charged = stmt.agg(F.sum("total_charge_usd")).first()[0]
    billed = reports.untagged_spend(t.usage, t.prices, W).agg(F.sum("cost_usd")).first()[0]
    assert charged == pytest.approx(billed, rel=1e-9)
    assert stmt.where("unallocated_warehouse_usd > 0 and tenant <> 'Unallocated'").count() == 0
