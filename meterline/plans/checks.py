"""Validation checks run after a configuration change, over the trailing
30 days up to as_of, and the reconciliation of billed against allocated cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import (
    FALLBACK_IDENTITY, QUERY_TAG, attribution_tier, in_date_range, narrow_tags, pct, tag_value,
)
from meterline.operators.allocation import (
    billed_hours, priced_warehouse_usage, sql_warehouse_usage, warehouse_hour_pools,
    warehouse_statements,
)
from meterline.operators.common import distinct_by
from meterline.operators.pricing import price_at_current_rate
from meterline.operators.rollups import count_by, share_of_all
from meterline.operators.tenants import resolve_tenants
from meterline.plans.reports import load_tables
from meterline.window import DEFAULT_WINDOW, ReportWindow

TRAILING_DAYS = 30


def _shares(counts: DataFrame, count_col: str, pct_col: str) -> DataFrame:
    return share_of_all(counts, count_col, pct_col)


def billing_total(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                  currency: str | None = None) -> DataFrame:
    """Check 1: SQL warehouse spend of the trailing window at current list
    prices (open-ended rows; every currency unless one is given, so a SKU
    priced in two currencies counts twice).  Null when nothing matches."""
    w = window.trailing(TRAILING_DAYS)
    u = (sql_warehouse_usage(usage).where(in_date_range("usage_date", w.start, w.end))
         .select("usage_record_id", "sku_name", "usage_unit", "usage_quantity"))
    u = distinct_by(u, "usage_record_id")
    j = price_at_current_rate(u, prices, currency)
    return j.agg(F.round(F.sum("cost"), 2).cast("double").alias("cost_usd")).select(
        F.lit("billing_total_sql_warehouses").alias("check_label"), "cost_usd")


def reconcile_allocation(usage: DataFrame, prices: DataFrame, history: DataFrame,
                         window: ReportWindow = DEFAULT_WINDOW, tolerance_pct: float = 1.0) -> DataFrame:
    """Billed SQL warehouse cost of the trailing window against what the
    query-share allocation assigns, with the gap split by cause: pools no
    finished statement touched (idle) and pools whose statements weigh 0.

    One pass: per-hour statement weights are left-joined to the pools and a
    single aggregate sums each class.
    """
    w = window.trailing(TRAILING_DAYS)
    pools = warehouse_hour_pools(priced_warehouse_usage(usage, prices, w.as_of, w.start, w.end))
    weights = (warehouse_statements(history, w.start, w.end, finished_only=True)
               .groupBy("warehouse_id", F.col("query_start_hour").alias("usage_hour"))
               .agg(F.sum("compute_ms").alias("_w")))
    j = pools.join(weights, ["warehouse_id", "usage_hour"], "left")
    c = F.col("hour_cost_usd")
    agg = j.agg(F.sum(c).alias("billed_usd"),
                F.sum(F.when(F.col("_w").isNull(), c).otherwise(F.lit(0.0))).alias("idle_usd"),
                F.sum(F.when(F.col("_w") == 0, c).otherwise(F.lit(0.0))).alias("zero_weight_usd"))
    billed = F.coalesce(F.col("billed_usd"), F.lit(0.0))
    out = (agg.withColumn("billed_usd", billed)
           .withColumn("idle_usd", F.coalesce("idle_usd", F.lit(0.0)))
           .withColumn("zero_weight_usd", F.coalesce("zero_weight_usd", F.lit(0.0)))
           .withColumn("allocated_usd", F.col("billed_usd") - F.col("idle_usd") - F.col("zero_weight_usd"))
           .withColumn("gap_pct", pct(F.col("billed_usd") - F.col("allocated_usd"), "billed_usd"))
           .withColumn("passed", F.col("gap_pct") < F.lit(float(tolerance_pct))))
    cols = ["billed_usd", "allocated_usd", "idle_usd", "zero_weight_usd", "gap_pct", "passed"]
    current = billing_total(usage, prices, window).select(
        *[F.lit(None).cast(out.schema[c].dataType).alias(c) for c in cols],
        F.col("cost_usd").alias("current_rate_usd"))
    # Both sides are one-row aggregates: stack them and keep each column's value.
    stacked = out.select(*cols, F.lit(None).cast("double").alias("current_rate_usd")).unionByName(current)
    return stacked.agg(*[F.max(c).alias(c) for c in cols + ["current_rate_usd"]])


def tagging_hygiene(usage: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Check 2: share of usage rows per attribution tier (of rows, not money)."""
    w = window.trailing(TRAILING_DAYS)
    u = (usage.where(in_date_range("usage_date", w.start, w.end))
         .select("usage_record_id", "usage_quantity", narrow_tags("custom_tags").alias("custom_tags"),
                 "identity_metadata"))
    u = distinct_by(u, "usage_record_id")
    counts = count_by(u, attribution_tier().alias("resolution_status"), "row_count",
                      "usage_quantity", "total_dbus", digits=2)
    return _shares(counts, "row_count", "pct_rows")


def orphaned_query_count(usage: DataFrame, history: DataFrame,
                         window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Check 3: warehouse statements of any status in the trailing window whose
    (warehouse, start hour) has no billed usage.  One row, 0 when none."""
    w = window.trailing(TRAILING_DAYS)
    hours = billed_hours(usage, w.start, w.end).withColumnRenamed("usage_hour", "query_start_hour")
    stmts = warehouse_statements(history, w.start, w.end)
    orphans = stmts.join(hours, ["warehouse_id", "query_start_hour"], "left_anti")
    return orphans.agg(F.count("*").alias("orphaned_query_count"))


def query_tag_coverage(history: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Check 4: share of finished warehouse statements resolved by query tag
    versus identity fallback (a null identity still counts as fallback)."""
    w = window.trailing(TRAILING_DAYS)
    stmts = warehouse_statements(history, w.start, w.end, finished_only=True, columns=["query_tags"])
    res = F.when(tag_value("query_tags").isNotNull(), F.lit(QUERY_TAG)).otherwise(F.lit(FALLBACK_IDENTITY))
    counts = count_by(stmts, res.alias("resolution"), "query_count")
    return _shares(counts, "query_count", "pct_queries")


def resolver_summary(usage: DataFrame, mapping: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Resolved usage rows and DBUs per tenant resolution tier, trailing window."""
    w = window.trailing(TRAILING_DAYS)
    u = (usage.where(in_date_range("usage_date", w.start, w.end))
         .select("usage_record_id", "usage_quantity", narrow_tags("custom_tags").alias("custom_tags"),
                 "identity_metadata"))
    u = distinct_by(u, "usage_record_id")
    resolved = resolve_tenants(u, mapping, window.as_of)
    counts = count_by(resolved, F.col("resolution_method"), "row_count", "usage_quantity", "total_dbus")
    return _shares(counts, "row_count", "pct_rows")


def self_check_report(usage: DataFrame, prices: DataFrame, history: DataFrame, mapping: DataFrame,
                      window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The four checks in one table, each measured against its target:

    1. billed against allocated warehouse cost: gap under 1 %;
    2. unattributable usage rows: 0 %;
    3. orphaned warehouse statements: 0;
    4. query-tag share of finished statements: reported (it should rise).

    Also reports the share of usage rows that resolve to no tenant once the
    principal map is applied.  Columns: ``check_id, check_name, metric,
    value, target, passed``.
    """
    rec = reconcile_allocation(usage, prices, history, window).select(
        F.lit(1).alias("check_id"), F.lit("billing_vs_allocation").alias("check_name"),
        F.lit("gap_pct").alias("metric"), F.col("gap_pct").alias("value"),
        F.lit("< 1").alias("target"), F.col("passed"))
    hyg = tagging_hygiene(usage, window)
    unattr = hyg.agg(F.sum(F.when(F.col("resolution_status") == "UNATTRIBUTABLE", F.col("pct_rows"))
                           .otherwise(F.lit(0.0))).alias("value")).select(
        F.lit(2).alias("check_id"), F.lit("tagging_hygiene").alias("check_name"),
        F.lit("unattributable_pct_rows").alias("metric"), "value", F.lit("= 0").alias("target"),
        (F.col("value") == 0).alias("passed"))
    orphans = orphaned_query_count(usage, history, window).select(
        F.lit(3).alias("check_id"), F.lit("orphaned_queries").alias("check_name"),
        F.lit("orphaned_query_count").alias("metric"),
        F.col("orphaned_query_count").cast("double").alias("value"), F.lit("= 0").alias("target"),
        (F.col("orphaned_query_count") == 0).alias("passed"))
    cov = query_tag_coverage(history, window)
    tagged = cov.agg(F.sum(F.when(F.col("resolution") == QUERY_TAG, F.col("pct_queries"))
                           .otherwise(F.lit(0.0))).alias("value")).select(
        F.lit(4).alias("check_id"), F.lit("query_tag_coverage").alias("check_name"),
        F.lit("query_tag_pct").alias("metric"), "value", F.lit("rising").alias("target"),
        F.lit(None).cast("boolean").alias("passed"))
    res = resolver_summary(usage, mapping, window)
    mapped = res.agg(F.sum(F.when(F.col("resolution_method") == "UNATTRIBUTABLE", F.col("pct_rows"))
                           .otherwise(F.lit(0.0))).alias("value")).select(
        F.lit(5).alias("check_id"), F.lit("resolver_coverage").alias("check_name"),
        F.lit("unattributable_pct_rows_after_mapping").alias("metric"), "value",
        F.lit("= 0").alias("target"), (F.col("value") == 0).alias("passed"))
    return (rec.unionByName(unattr).unionByName(orphans).unionByName(tagged).unionByName(mapped)
            .orderBy("check_id"))


# ---- jobs over a dataset folder ------------------------------------------

def billing_total_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check 1: trailing-30-day SQL warehouse spend at current prices."""
    t = load_tables(spark, tables_dir)
    return billing_total(t.usage, t.prices)


def reconcile_allocation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed against allocated warehouse cost, with the gap by cause."""
    t = load_tables(spark, tables_dir)
    return reconcile_allocation(t.usage, t.prices, t.history)


def tagging_hygiene_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check 2: usage rows by attribution tier."""
    t = load_tables(spark, tables_dir)
    return tagging_hygiene(t.usage)


def orphaned_query_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check 3: warehouse statements with no billed hour."""
    t = load_tables(spark, tables_dir)
    return orphaned_query_count(t.usage, t.history)


def query_tag_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check 4: query-tag share of finished warehouse statements."""
    t = load_tables(spark, tables_dir)
    return query_tag_coverage(t.history)


def resolver_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved usage rows per tier over the trailing window."""
    t = load_tables(spark, tables_dir)
    return resolver_summary(t.usage, t.mapping)


def self_check_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All checks against their targets."""
    t = load_tables(spark, tables_dir)
    return self_check_report(t.usage, t.prices, t.history, t.mapping)
