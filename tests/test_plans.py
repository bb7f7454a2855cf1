"""Physical plan checks: no Python in the hot path, the price join is a
broadcast hash join (never a nested loop), filters and column pruning reach
the Parquet scan, and the allocation needs no window over a warehouse-hour."""

import pytest

from meterline.plans import reports
from meterline.sources.tables import Tables
from meterline.window import DEFAULT_WINDOW as W


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def t(spark, sf_dir):
    return Tables(spark, sf_dir)


@pytest.mark.parametrize("build", [
    lambda t: reports.warehouse_cost(t.usage, t.prices, t.warehouses, W),
    lambda t: reports.cost_per_query(t.usage, t.prices, t.history, W),
    lambda t: reports.tenant_cost_by_query_share(t.usage, t.prices, t.history, t.warehouses, W),
    lambda t: reports.serverless_vs_classic(t.usage, t.prices, t.history, t.warehouses, W, 2.0),
])
def test_no_python_and_no_nested_loop(t, build):
    p = plan_of(build(t))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in p, bad
    assert "BroadcastHashJoin" in p


def test_filters_and_pruning_reach_the_scan(t):
    text = formatted(reports.warehouse_cost(t.usage, t.prices, t.warehouses, W))
    blocks = [b for b in text.split("\n\n") if "Scan parquet" in b and "billing_usage" in b]
    assert blocks, text
    scan = blocks[0]
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(billing_origin_product,SQL)" in pushed
    assert "GreaterThanOrEqual(usage_date,2025-01-01)" in pushed
    read = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "identity_metadata" not in read and "custom_tags" not in read
    assert "usage_metadata:struct<warehouse_id:string>" in read


def test_allocation_uses_no_window(t):
    p = plan_of(reports.cost_per_query(t.usage, t.prices, t.history, W))
    assert "Window" not in p


def test_price_join_is_keyed_whatever_the_size_of_the_list(spark, t):
    from meterline.operators.pricing import normalize_prices, price_usage
    from pyspark.sql import functions as F
    u = t.usage.select("usage_record_id", "sku_name", "usage_unit", "usage_quantity", "usage_end_time")
    total = lambda: price_usage(u, normalize_prices(t.prices, W.as_of)).agg(F.sum("cost"), F.count("*"))
    small = total().collect()
    limits = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in limits:
            spark.conf.set(k, "-1")
        plan = plan_of(total())
        assert "SortMergeJoin" in plan and total().collect() == small
    finally:
        for k, v in limits.items():
            spark.conf.set(k, v)


def test_co_partitioned_layout_shuffles_statements_once_and_agrees(spark, t):
    safe = reports.cost_per_query(t.usage, t.prices, t.history, W)
    co = reports.cost_per_query(t.usage, t.prices, t.history, W, layout="co_partitioned")
    a = {r.statement_id: r.query_attributed_dollars_estimation for r in safe.collect()}
    b = {r.statement_id: r.query_attributed_dollars_estimation for r in co.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k])) for k in a)
    # With broadcasts and adaptive re-planning off, the shuffle structure is
    # plain: statements move once in the co-partitioned layout.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        n_safe = plan_of(reports.cost_per_query(t.usage, t.prices, t.history, W)).count("Exchange hashpartitioning")
        co_plan = plan_of(reports.cost_per_query(t.usage, t.prices, t.history, W, layout="co_partitioned"))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert co_plan.count("Exchange hashpartitioning") == n_safe - 2
    assert "REPARTITION_BY_COL" in co_plan and "ReusedExchange" in co_plan


def test_cost_insights_read_only_their_columns(spark, sf_dir):
    from meterline.plans import insights
    text = formatted(insights.cost_per_principal_job(spark, sf_dir))
    scan = [b for b in text.split("\n\n") if "Scan parquet" in b and "query_history" in b][0]
    read = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "executed_by:" in read and "total_task_duration_ms:" in read
    for other in ("end_time", "client_application", "query_source", "total_duration_ms", "read_rows", "execution_status"):
        assert f"{other}:" not in read.replace("total_task_duration_ms", "").replace("execution_duration_ms", ""), other
