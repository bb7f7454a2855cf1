"""Intermediate stages of the reports, exposed as jobs of their own, and the
data-quality diagnostics that explain where reports lose or duplicate money.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.allocation import (
    billed_hours, priced_warehouse_usage, sql_warehouse_usage, statement_attributes,
    warehouse_hour_pools, warehouse_statements,
)
from meterline.functions.columns import in_date_range
from meterline.operators.common import distinct_by
from meterline.operators.pricing import COST, DBUS, exact_cost, normalize_prices, price_usage
from meterline.operators.warehouses import latest_snapshot, reused_warehouse_ids
from meterline.plans.reports import load_tables
from meterline.window import DEFAULT_WINDOW, ReportWindow

PRICED_COLUMNS = ["usage_record_id", "usage_date", "usage_end_time", "sku_name", "usage_unit",
                  "usage_quantity"]


def priced_usage(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                 bounds: str = "closed") -> DataFrame:
    """Every distinct usage record with its dated USD price interval.

    One row per (record, matching interval); a record no interval covers
    gives one row with a null interval and price and ``is_priced`` false.
    ``unit_price`` is the effective list price with a missing value as 0,
    and ``cost_usd`` = quantity x unit_price (0 when unpriced).
    """
    u = distinct_by(usage.select(*PRICED_COLUMNS), "usage_record_id")
    p = price_usage(u, normalize_prices(prices, window.as_of), bounds=bounds)
    unit_price = F.when(F.col("is_priced"), F.coalesce(F.col("unit_px"), F.lit(0).cast("decimal(38,18)")))
    return p.select(*PRICED_COLUMNS, "price_start_time",
                    unit_price.cast("decimal(38,18)").alias("unit_price"),
                    F.col("cost").cast("double").alias("cost_usd"), "is_priced")


def unpriced_usage(usage: DataFrame, prices: DataFrame,
                   window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Usage no USD price covers (no interval, or only intervals with no
    effective list price), per SKU and unit: record count and quantity.

    The per-record test groups on the de-duplication key, so it reuses that
    shuffle's partitioning instead of adding one.
    """
    u = distinct_by(usage.select(*PRICED_COLUMNS), "usage_record_id")
    p = price_usage(u, normalize_prices(prices, window.as_of))
    per_record = (p.groupBy("usage_record_id", "sku_name", "usage_unit", "usage_quantity")
                  .agg(F.max(F.col("unit_px").isNotNull().cast("int")).alias("_priced")))
    return (per_record.where(F.col("_priced") == 0)
            .groupBy("sku_name", "usage_unit")
            .agg(F.count("*").alias("records"),
                 F.sum("usage_quantity").cast(DBUS).alias("quantity")))


def price_boundary_double_counts(usage: DataFrame, prices: DataFrame,
                                 window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Records matched by two or more USD price intervals because they end
    exactly on a price change, with the cost counted beyond the later price."""
    u = distinct_by(usage.select(*PRICED_COLUMNS), "usage_record_id")
    p = price_usage(u, normalize_prices(prices, window.as_of)).where(F.col("is_priced"))
    return (p.groupBy("usage_record_id", "sku_name", "usage_end_time")
            .agg(F.count("*").cast("int").alias("matches"),
                 F.sum("cost").alias("_total"),
                 F.max_by("cost", "price_start_time").alias("_later"))
            .where(F.col("matches") >= 2)
            .select("usage_record_id", "sku_name", "usage_end_time", "matches",
                    (F.col("_total") - F.col("_later")).cast("double").alias("excess_cost_usd")))


def orphan_queries(usage: DataFrame, history: DataFrame,
                   window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Warehouse statements whose start hour has no billed usage on their
    warehouse: an anti join against the distinct billed hours."""
    hours = billed_hours(usage, window.start, window.end).withColumnRenamed(
        "usage_hour", "query_start_hour")
    stmts = warehouse_statements(history, window.start, window.end, columns=["execution_status"])
    return (stmts.join(hours, ["warehouse_id", "query_start_hour"], "left_anti")
            .select("statement_id", "warehouse_id", "query_start_hour", "execution_status"))


def query_attribution_keys(history: DataFrame) -> DataFrame:
    """Per distinct warehouse statement, over all history: weight, queue time,
    source and tenant with its resolution method, before any cost."""
    stmts = warehouse_statements(history, columns=["waiting_at_capacity_duration_ms",
                                                   "query_source", "query_tags", "executed_by"])
    return statement_attributes(stmts).select(
        "statement_id", "warehouse_id", "compute_ms", "queue_ms", "query_source_type",
        "query_source_id", "tenant_key", "tenant_resolution_method")


def hour_weight_totals(history: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Statements and total compute time per warehouse and start hour (any
    status, start date in the range): the denominators of the split."""
    stmts = warehouse_statements(history, window.start, window.end)
    return (stmts.groupBy("warehouse_id", "query_start_hour")
            .agg(F.count("*").alias("statements"),
                 F.sum("compute_ms").alias("total_compute_ms_in_hour")))


def warehouse_activity_hours(usage: DataFrame, history: DataFrame,
                             window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per warehouse with billing or finished statements in the range:
    distinct billed end hours, distinct start hours of finished statements,
    and idle hours (billed minus active, floored at 0)."""
    billed = (billed_hours(usage, window.start, window.end)
              .groupBy("warehouse_id").agg(F.count("*").alias("billed_hours")))
    active = (warehouse_statements(history, window.start, window.end, finished_only=True)
              .select("warehouse_id", "query_start_hour").distinct()
              .groupBy("warehouse_id").agg(F.count("*").alias("active_query_hours")))
    j = billed.join(active, "warehouse_id", "full")
    b = F.coalesce("billed_hours", F.lit(0)).cast("bigint")
    a = F.coalesce("active_query_hours", F.lit(0)).cast("bigint")
    return j.select("warehouse_id", b.alias("billed_hours"), a.alias("active_query_hours"),
                    F.greatest(b - a, F.lit(0)).cast("bigint").alias("idle_hours"))


def current_rate_costs(usage: DataFrame, prices: DataFrame,
                       window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each distinct SQL warehouse usage record of the range priced at every
    current (open-ended) list price of its SKU and unit, in any currency:
    one row per record and currency."""
    u = (sql_warehouse_usage(usage).where(in_date_range("usage_date", window.start, window.end))
         .select("usage_record_id", "sku_name", "usage_unit", "usage_quantity"))
    u = distinct_by(u, "usage_record_id")
    cur = prices.where(F.col("price_end_time").isNull()).select(
        "sku_name", "usage_unit", "currency_code", F.col("pricing.effective_list.default").alias("unit_px"))
    j = u.join(cur, ["sku_name", "usage_unit"], "inner")
    return j.select("usage_record_id", "sku_name", "usage_unit", "currency_code",
                    "usage_quantity", F.col("unit_px").cast("decimal(38,18)").alias("unit_px"),
                    exact_cost(F.col("usage_quantity"), F.col("unit_px").cast(COST)).cast("double")
                    .alias("cost_at_current_rate"))


# ---- jobs over a dataset folder ------------------------------------------

def normalized_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD price intervals with open ends closed the day after as_of."""
    t = load_tables(spark, tables_dir)
    return normalize_prices(t.prices, DEFAULT_WINDOW.as_of)


def priced_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage record with its closed-interval USD price."""
    t = load_tables(spark, tables_dir)
    return priced_usage(t.usage, t.prices)


def priced_usage_half_open_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage record priced with half-open intervals (start < end_time <= end)."""
    t = load_tables(spark, tables_dir)
    return priced_usage(t.usage, t.prices, bounds="half_open").select(
        "usage_record_id", "price_start_time", "unit_price", "cost_usd", "is_priced")


def warehouse_hour_pools_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced SQL warehouse cost and DBUs per warehouse and end hour."""
    t = load_tables(spark, tables_dir)
    w = DEFAULT_WINDOW
    return warehouse_hour_pools(priced_warehouse_usage(t.usage, t.prices, w.as_of, w.start, w.end))


def billed_warehouse_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct warehouse-hours with SQL warehouse billing in the range."""
    t = load_tables(spark, tables_dir)
    return billed_hours(t.usage, DEFAULT_WINDOW.start, DEFAULT_WINDOW.end)


def orphan_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse statements in the range with no billed hour."""
    t = load_tables(spark, tables_dir)
    return orphan_queries(t.usage, t.history)


def query_attribution_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, queue, source and tenant per warehouse statement."""
    t = load_tables(spark, tables_dir)
    return query_attribution_keys(t.history)


def warehouse_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of each warehouse per workspace."""
    t = load_tables(spark, tables_dir)
    return latest_snapshot(t.warehouses).select(
        "workspace_id", "warehouse_id", "warehouse_name", "warehouse_type", "warehouse_size",
        "change_time", "delete_time", "wh_status", "warehouse_label")


def reused_warehouse_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse ids present in more than one workspace."""
    t = load_tables(spark, tables_dir)
    return reused_warehouse_ids(t.warehouses)


def unpriced_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage that no USD list price covers, per SKU and unit."""
    t = load_tables(spark, tables_dir)
    return unpriced_usage(t.usage, t.prices)


def price_boundary_double_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage records priced twice on a price change."""
    t = load_tables(spark, tables_dir)
    return price_boundary_double_counts(t.usage, t.prices)



def hour_weight_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements and compute time per warehouse-hour."""
    t = load_tables(spark, tables_dir)
    return hour_weight_totals(t.history)


def warehouse_activity_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed, active and idle hours per warehouse."""
    t = load_tables(spark, tables_dir)
    return warehouse_activity_hours(t.usage, t.history)


def current_rate_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL warehouse usage priced at current list rates, per currency."""
    t = load_tables(spark, tables_dir)
    return current_rate_costs(t.usage, t.prices)
