"""Dashboard datasets and analyses built on priced usage and per-statement cost:
spend trends and forecast, tagging, workspaces, warehouse health and the
places where allocated cost concentrates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import date_lit, pct, tag_tenant, tag_value, time_key
from meterline.operators.allocation import (
    billed_hours, priced_warehouse_usage, statement_attributes, tenant_hour_allocation,
    warehouse_hour_pools, warehouse_statements,
)
from meterline.operators.common import distinct_by
from meterline.operators.pricing import DBUS
from meterline.operators.ranking import rank_groups
from meterline.operators.stats import daily_spine, histogram_percentiles, hour_runs, peak_concurrency, value_histogram
from meterline.operators.tenants import active_mappings
from meterline.plans.reports import cost_per_query, load_tables, priced_usage_in_range
from meterline.window import DEFAULT_WINDOW, ReportWindow


# ---- spend trends --------------------------------------------------------

def spend_by_day_and_sku(usage: DataFrame, prices: DataFrame,
                         window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily cost and DBUs per SKU across all products."""
    priced = priced_usage_in_range(usage, prices, window, [])
    return (priced.groupBy("usage_date", "sku_name")
            .agg(F.sum("cost").cast("double").alias("cost_usd"),
                 F.sum("usage_quantity").cast(DBUS).alias("dbus")))


def daily_spend(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                keys: list[str] | None = None) -> DataFrame:
    """Cost per calendar day of the range (per series when ``keys`` names
    usage columns such as ``sku_name``), 0 on days without usage."""
    keys = list(keys or [])
    priced = priced_usage_in_range(usage, prices, window, keys)
    daily = priced.groupBy("usage_date", *keys).agg(F.sum("cost").cast("double").alias("daily_cost"))
    return daily_spine(daily, window.start, window.end, keys=keys)


def spend_moving_average(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                         days: int = 7, keys: list[str] | None = None) -> DataFrame:
    """Trailing mean of daily spend over ``days`` calendar days (empty days
    count as 0; the first days average what the range holds), for the total
    or per series.  The window is partitioned by series and holds one row
    per day of the range."""
    keys = list(keys or [])
    daily = daily_spend(usage, prices, window, keys)
    w = Window.partitionBy(*keys).orderBy("usage_date").rowsBetween(-(days - 1), 0)
    return daily.select(*keys, "usage_date", "daily_cost", F.avg("daily_cost").over(w).alias("ma7"))


def spend_forecast(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                   horizon_days: int = 30, keys: list[str] | None = None) -> DataFrame:
    """Daily spend for ``horizon_days`` from as_of, projected from an
    ordinary-least-squares line through the range's daily totals (t = days
    since the range start), floored at 0; per series when ``keys`` are
    given.  The fit is one aggregate row per series; the forecast days are
    generated from it."""
    keys = list(keys or [])
    daily = daily_spend(usage, prices, window, keys)
    t = F.datediff(F.col("usage_date"), date_lit(window.start)).cast("double")
    fit = daily.groupBy(*keys).agg(F.regr_slope(F.col("daily_cost"), t).alias("b"),
                                   F.regr_intercept(F.col("daily_cost"), t).alias("a"))
    last = window.as_of + dt.timedelta(days=horizon_days - 1)
    days = fit.select(*keys, "a", "b",
                      F.explode(F.sequence(date_lit(window.as_of), date_lit(last))).alias("forecast_date"))
    tf = F.datediff(F.col("forecast_date"), date_lit(window.start)).cast("double")
    return days.select(*keys, "forecast_date",
                       F.greatest(F.col("a") + F.col("b") * tf, F.lit(0.0)).alias("forecast_cost"))


def spend_spikes(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                 days: int = 28, deviations: float = 3.0, least_usd: float = 1.0) -> DataFrame:
    """Days on which a workspace's spend on a product exceeds the mean of the
    ``days`` days before by more than ``deviations`` sample standard deviations and
    by more than ``least_usd``.

    Days without usage count as 0, and a day with fewer days before it in the range
    isn't judged.  Earlier spikes stay in later baselines.  The window holds one
    row per day of the range."""
    series = ["workspace_id", "billing_origin_product"]
    before = Window.partitionBy(*series).orderBy("usage_date").rowsBetween(-days, -1)
    judged = daily_spend(usage, prices, window, series).select(
        "usage_date", *series, F.col("daily_cost").alias("cost_usd"), F.avg("daily_cost").over(before).alias("baseline_usd"),
        F.stddev_samp("daily_cost").over(before).alias("_deviation")).where(F.col("usage_date") >= date_lit(window.start + dt.timedelta(days=days)))
    excess = F.col("cost_usd") - F.col("baseline_usd")
    return (judged.withColumn("excess_usd", excess).where((excess > deviations * F.col("_deviation")) & (excess > least_usd))
            .drop("_deviation"))


def tagged_vs_untagged(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                       grain: str = "Month") -> DataFrame:
    """Tagged and untagged spend per period, with the tagged share."""
    priced = priced_usage_in_range(usage, prices, window, ["custom_tags"])
    tagged = tag_value("custom_tags").isNotNull()
    zero = F.lit(0).cast("decimal(38,18)")
    agg = (priced.groupBy(time_key("usage_date", grain).alias("time_key"))
           .agg(F.sum(F.when(tagged, F.col("cost")).otherwise(zero)).cast("double").alias("tagged_cost_usd"),
                F.sum(F.when(tagged, zero).otherwise(F.col("cost"))).cast("double").alias("untagged_cost_usd")))
    return agg.withColumn("tagged_pct", pct("tagged_cost_usd",
                                            F.col("tagged_cost_usd") + F.col("untagged_cost_usd")))


def workspace_segmentation(usage: DataFrame, prices: DataFrame, workspaces: DataFrame | None = None,
                           window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Cost and DBUs per workspace and product, named from the workspace list
    (null name when a workspace is unlisted)."""
    priced = priced_usage_in_range(usage, prices, window, ["workspace_id", "billing_origin_product"])
    agg = (priced.groupBy("workspace_id", "billing_origin_product")
           .agg(F.sum("cost").cast("double").alias("cost_usd"),
                F.sum("usage_quantity").cast(DBUS).alias("dbus")))
    if workspaces is None:
        named = agg.withColumn("workspace_name", F.lit(None).cast("string"))
    else:
        ws = workspaces.select("workspace_id", "workspace_name")
        named = agg.join(ws, "workspace_id", "left")
    return named.select("workspace_id", "workspace_name", "billing_origin_product", "cost_usd", "dbus")


# ---- warehouse health ----------------------------------------------------

def warehouse_query_stats(usage: DataFrame, prices: DataFrame, history: DataFrame,
                          window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per warehouse with cost or statements: cost, statement count, failure
    and cache-hit rates, exact median and 95th percentile duration, queue
    time and spill.  History is read once, into a histogram of durations that
    carries the other sums along."""
    cost = (priced_warehouse_usage(usage, prices, window.as_of, window.start, window.end)
            .groupBy("warehouse_id").agg(F.sum("cost").alias("_cost")))
    stmts = warehouse_statements(history, window.start, window.end,
                                 columns=["execution_status", "from_result_cache", "total_duration_ms",
                                          "waiting_at_capacity_duration_ms", "spilled_local_bytes"])
    failed, queued = F.col("execution_status") == "FAILED", F.coalesce("waiting_at_capacity_duration_ms", F.lit(0))
    histogram = value_histogram(stmts, "warehouse_id", "total_duration_ms", {
        "_failed": failed.cast("long"), "_known": failed.isNotNull().cast("long"),
        "_cached": F.coalesce(F.col("from_result_cache"), F.lit(False)).cast("long"),
        "_queue": queued, "_spill": F.col("spilled_local_bytes")})
    stats = (histogram.groupBy("warehouse_id")
             .agg(F.sum("_c").alias("query_count"),
                  F.try_divide(F.sum("_failed"), F.sum("_known")).alias("failed_rate"),
                  F.try_divide(F.sum("_cached"), F.sum("_c")).alias("cache_hit_rate"),
                  F.sum("_queue").alias("total_queue_ms"), F.sum("_spill").alias("spilled_bytes")))
    pcts = histogram_percentiles(histogram, "warehouse_id", "total_duration_ms", {"p50_duration_ms": 0.5, "p95_duration_ms": 0.95})
    stats = stats.join(pcts, "warehouse_id", "left")
    j = cost.join(stats, "warehouse_id", "full")
    return j.select(
        "warehouse_id",
        F.coalesce(F.col("_cost"), F.lit(0)).cast("double").alias("cost_usd"),
        F.coalesce("query_count", F.lit(0)).cast("bigint").alias("query_count"),
        "failed_rate", "cache_hit_rate", "p50_duration_ms", "p95_duration_ms",
        F.coalesce("total_queue_ms", F.lit(0)).cast("bigint").alias("total_queue_ms"),
        F.coalesce("spilled_bytes", F.lit(0)).cast("bigint").alias("spilled_bytes"))


def warehouse_peak_concurrency(history: DataFrame) -> DataFrame:
    """Most statements in progress at once on each warehouse and day, when that was
    first so, and how many were in progress that day.  Time in the queue counts."""
    stmts = distinct_by(history.where(F.col("compute.warehouse_id").isNotNull())
                        .select("statement_id", F.col("compute.warehouse_id").alias("warehouse_id"), "start_time", "end_time"), "statement_id")
    return peak_concurrency(stmts, "warehouse_id", "start_time", "end_time").select(
        "warehouse_id", "day", F.col("peak").alias("peak_statements"), "peak_at", F.col("touching").alias("statements"))


def billed_and_active_hours(usage: DataFrame, history: DataFrame, window: ReportWindow) -> DataFrame:
    """Per billed warehouse: distinct billed end hours and distinct start hours
    of finished statements (0 when none)."""
    b = (billed_hours(usage, window.start, window.end)
         .groupBy("warehouse_id").agg(F.count("*").alias("billed_hours")))
    a = (warehouse_statements(history, window.start, window.end, finished_only=True)
         .select("warehouse_id", "query_start_hour").distinct()
         .groupBy("warehouse_id").agg(F.count("*").alias("active_hours")))
    return (b.join(a, "warehouse_id", "left")
            .withColumn("active_hours", F.coalesce("active_hours", F.lit(0)))
            .withColumn("idle_hours", F.greatest(F.col("billed_hours") - F.col("active_hours"), F.lit(0))))


def warehouse_sizing_flags(usage: DataFrame, history: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                           queue_threshold: float = 0.2, spill_threshold: float = 0.1,
                           idle_threshold: float = 0.5) -> DataFrame:
    """Undersized when the share of queued or spilling statements passes its
    threshold; oversized when the idle share of billed hours does."""
    stmts = warehouse_statements(history, window.start, window.end,
                                 columns=["waiting_at_capacity_duration_ms", "spilled_local_bytes"])
    shares = (stmts.groupBy("warehouse_id")
              .agg(F.avg((F.coalesce("waiting_at_capacity_duration_ms", F.lit(0)) > 0).cast("double"))
                   .alias("queued_share"),
                   F.avg((F.coalesce("spilled_local_bytes", F.lit(0)) > 0).cast("double"))
                   .alias("spilled_share")))
    hours = billed_and_active_hours(usage, history, window)
    j = shares.join(hours, "warehouse_id", "left")
    idle_share = F.try_divide(F.col("idle_hours").cast("double"), F.col("billed_hours").cast("double"))
    return (j.withColumn("idle_share", idle_share)
            .select("warehouse_id", "queued_share", "spilled_share", "idle_share",
                    ((F.col("queued_share") > queue_threshold)
                     | (F.col("spilled_share") > spill_threshold)).alias("undersized"),
                    F.coalesce(F.col("idle_share") > idle_threshold, F.lit(False)).alias("oversized")))


def warehouse_duration_quantiles_approx(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 duration per warehouse over all history.

    ``percentile_approx`` merges mergeable sketches across partitions (rank
    error about 1/accuracy of n) and returns actual durations; no group's
    values are gathered in one place."""
    stmts = distinct_by(history.where(F.col("compute.warehouse_id").isNotNull())
                        .select("statement_id", F.col("compute.warehouse_id").alias("warehouse_id"),
                                "total_duration_ms"), "statement_id")
    q = F.percentile_approx("total_duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (stmts.groupBy("warehouse_id").agg(q.alias("_q"))
            .select("warehouse_id", F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p90_ms"),
                    F.col("_q")[2].cast("bigint").alias("p99_ms")))


def approx_distinct_principals_per_tenant(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct run-as principals per tagged tenant and month
    (HyperLogLog++ sketches merged across partitions; repeated records do
    not change a distinct count, so no de-duplication shuffle is needed)."""
    u = usage.where(tag_value("custom_tags").isNotNull()
                    & F.col("identity_metadata.run_as").isNotNull())
    return (u.groupBy(tag_value("custom_tags").alias("tenant"),
                      F.trunc("usage_date", "month").alias("month"))
            .agg(F.approx_count_distinct("identity_metadata.run_as", rsd).cast("bigint")
                 .alias("approx_principals")))


def warehouse_hour_utilization(usage: DataFrame, prices: DataFrame, history: DataFrame,
                               window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per billed warehouse-hour: pool cost, statements, compute time and
    whether its cost was allocated, absorbed by no statement (IDLE) or by
    statements of zero weight (ZERO_WEIGHT)."""
    pools = warehouse_hour_pools(priced_warehouse_usage(usage, prices, window.as_of,
                                                        window.start, window.end))
    per_hour = (warehouse_statements(history, window.start, window.end)
                .groupBy("warehouse_id", F.col("query_start_hour").alias("usage_hour"))
                .agg(F.count("*").alias("queries"), F.sum("compute_ms").alias("compute_ms")))
    j = pools.join(per_hour, ["warehouse_id", "usage_hour"], "left")
    queries = F.coalesce("queries", F.lit(0)).cast("bigint")
    cms = F.coalesce("compute_ms", F.lit(0)).cast("bigint")
    status = (F.when(queries == 0, F.lit("IDLE")).when(cms == 0, F.lit("ZERO_WEIGHT"))
              .otherwise(F.lit("ALLOCATED")))
    return j.select("warehouse_id", "usage_hour", "hour_cost_usd", queries.alias("queries"),
                    cms.alias("compute_ms"), status.alias("status"))


def warehouse_uptime_sessions(usage: DataFrame, prices: DataFrame, history: DataFrame,
                              window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Runs of consecutive billed hours per warehouse with their pool cost and
    the number of hours holding a finished statement start."""
    pools = warehouse_hour_pools(priced_warehouse_usage(usage, prices, window.as_of,
                                                        window.start, window.end))
    # Pools are keyed by the hour in which usage ends, and that can lie after the last usage date.
    active = (warehouse_statements(history, window.start, dt.date(9999, 12, 30), finished_only=True)
              .select("warehouse_id", F.col("query_start_hour").alias("usage_hour")).distinct()
              .withColumn("_active", F.lit(1)))
    hours = pools.join(active, ["warehouse_id", "usage_hour"], "left")
    runs = hour_runs(hours, "warehouse_id", "usage_hour")
    return (runs.groupBy("warehouse_id", F.col("run_start").alias("session_start"))
            .agg(F.count("*").alias("hours"), F.sum("hour_cost_usd").alias("cost_usd"),
                 F.count("_active").alias("active_hours")))


# ---- where allocated cost goes -------------------------------------------

def top_costly_queries_per_day(costs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` costliest statements of each start date (ties by id).

    A row-number filter per day becomes a group limit that Spark applies
    before and after the shuffle, so each day ships at most n rows per task."""
    d = costs.withColumn("query_date", F.to_date("start_time"))
    w = Window.partitionBy("query_date").orderBy(F.desc("query_attributed_dollars_estimation"),
                                                 F.asc("statement_id"))
    return (d.withColumn("cost_rank", F.row_number().over(w))
            .where(F.col("cost_rank") <= n)
            .select("query_date", F.col("cost_rank").cast("int"), "statement_id", "tenant_key",
                    "query_attributed_dollars_estimation"))


def tenant_cost_month_over_month(usage: DataFrame, prices: DataFrame,
                                 window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each tenant's monthly spend (tag, else ``Untagged``) against the month
    before, with months of the range a tenant had no usage filled as 0."""
    priced = priced_usage_in_range(usage, prices, window, ["custom_tags"])
    monthly = (priced.groupBy(tag_tenant().alias("tenant"), F.trunc("usage_date", "month").alias("month"))
               .agg(F.sum("cost").cast("double").alias("cost_usd")))
    first, last = window.start.replace(day=1), window.end.replace(day=1)
    months = (monthly.select("tenant").distinct()
              .select("tenant", F.explode(F.sequence(date_lit(first), date_lit(last),
                                                     F.expr("INTERVAL 1 MONTH"))).alias("month")))
    filled = (months.join(monthly, ["tenant", "month"], "left")
              .withColumn("cost_usd", F.coalesce("cost_usd", F.lit(0.0))))
    w = Window.partitionBy("tenant").orderBy("month")
    prev = F.lag("cost_usd").over(w)
    out = filled.withColumn("prev_cost_usd", prev)
    change = F.when(F.col("prev_cost_usd") != 0, F.round(
        F.lit(100.0) * (F.col("cost_usd") - F.col("prev_cost_usd")) / F.col("prev_cost_usd"), 2))
    return out.withColumn("change_pct", change).select("tenant", "month", "cost_usd", "prev_cost_usd",
                                                       "change_pct")


def statement_text_key(c: str = "statement_text"):
    """Case- and spacing-insensitive key of a statement: whitespace runs
    (Unicode) collapsed to one space, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"(?U)\s+", " ")))


def cost_by_statement_text(costs: DataFrame) -> DataFrame:
    """Allocated cost per normalized statement text."""
    return (costs.groupBy(statement_text_key().alias("text_key"))
            .agg(F.count("*").alias("statements"),
                 F.sum("query_attributed_dollars_estimation").alias("total_dollars"),
                 F.sum("query_attributed_dbus_estimation").alias("total_dbus"),
                 F.min("start_time").alias("first_seen")))


def cost_per_principal(costs: DataFrame) -> DataFrame:
    """Allocated cost and compute time per executing principal."""
    return (costs.groupBy("executed_by")
            .agg(F.count("*").alias("statements"), F.sum("compute_ms").alias("compute_ms"),
                 F.sum("query_attributed_dollars_estimation").alias("dollars"),
                 F.sum("query_attributed_dbus_estimation").alias("dbus")))


def failed_query_cost(costs: DataFrame) -> DataFrame:
    """Cost of failed and canceled statements per tenant, month and status."""
    return (costs.where(F.col("execution_status").isin("FAILED", "CANCELED"))
            .groupBy("tenant_key", F.trunc(F.to_date("start_time"), "month").alias("month"),
                     "execution_status")
            .agg(F.count("*").alias("statements"),
                 F.sum("query_attributed_dollars_estimation").alias("dollars")))


def cost_by_query_source(costs: DataFrame) -> DataFrame:
    """Allocated cost per start date, query source type and source object."""
    return (costs.groupBy(F.to_date("start_time").alias("query_date"), "query_source_type",
                          "query_source_id")
            .agg(F.count("*").alias("statements"),
                 F.sum("query_attributed_dollars_estimation").alias("dollars"),
                 F.sum("query_attributed_dbus_estimation").alias("dbus")))


def tenant_chargeback_statement(usage: DataFrame, prices: DataFrame, history: DataFrame,
                                window: ReportWindow = DEFAULT_WINDOW, grain: str = "Month") -> DataFrame:
    """Monthly charge per tenant, in two parts that do not overlap:

    - ``direct_cost_usd``: tagged spend on everything except SQL warehouse
      usage (the usage tag names the tenant; untagged rows go to ``Untagged``);
    - ``warehouse_share_usd``: the tenant's query-share allocation of SQL
      warehouse cost (finished statements, query tag else executing identity).

    ``unallocated_warehouse_usd`` on the ``Unallocated`` row holds warehouse
    cost that no finished statement absorbed, so the statement's total equals
    the priced bill of the range.
    """
    priced = priced_usage_in_range(usage, prices, window,
                                   ["custom_tags", "billing_origin_product", "usage_metadata"])
    is_wh = ((F.col("billing_origin_product") == "SQL")
             & F.col("usage_metadata.warehouse_id").isNotNull())
    direct = (priced.where(~is_wh)
              .groupBy(time_key("usage_date", grain).alias("time_key"), tag_tenant().alias("tenant"))
              .agg(F.sum("cost").cast("double").alias("direct_cost_usd")))
    # The pools come from the same priced rows, so usage is scanned and
    # de-duplicated once for both parts of the statement.
    pools = warehouse_hour_pools(priced.where(is_wh)
                                 .withColumn("warehouse_id", F.col("usage_metadata.warehouse_id")))
    stmts = statement_attributes(warehouse_statements(history, window.start, window.end,
                                                      finished_only=True,
                                                      columns=["executed_by", "query_tags"]))
    alloc = tenant_hour_allocation(stmts, pools)
    shared = (alloc.groupBy(time_key("query_hour", grain).alias("time_key"),
                            F.col("tenant_key").alias("tenant"))
              .agg(F.sum("allocated_cost_usd").alias("warehouse_share_usd")))
    billed = (pools.groupBy(time_key("usage_hour", grain).alias("time_key"))
              .agg(F.sum("hour_cost_usd").alias("_billed")))
    absorbed = shared.groupBy("time_key").agg(F.sum("warehouse_share_usd").alias("_absorbed"))
    unalloc = (billed.join(absorbed, "time_key", "left")
               .select("time_key", F.lit("Unallocated").alias("tenant"),
                       (F.col("_billed") - F.coalesce("_absorbed", F.lit(0.0))).alias("unallocated_warehouse_usd")))
    j = (direct.join(shared, ["time_key", "tenant"], "full")
         .join(unalloc, ["time_key", "tenant"], "full"))
    return (j.select("time_key", "tenant",
                     F.coalesce("direct_cost_usd", F.lit(0.0)).alias("direct_cost_usd"),
                     F.coalesce("warehouse_share_usd", F.lit(0.0)).alias("warehouse_share_usd"),
                     F.coalesce("unallocated_warehouse_usd", F.lit(0.0)).alias("unallocated_warehouse_usd"))
            .withColumn("total_charge_usd", F.col("direct_cost_usd") + F.col("warehouse_share_usd")
                        + F.col("unallocated_warehouse_usd"))
            .orderBy("time_key", F.desc("total_charge_usd")))


# ---- data arriving late or changing ---------------------------------------

def net_spend_by_record_type(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                             grain: str = "Month") -> DataFrame:
    """Records, quantity and cost per period and record type, so the effect of
    retractions (negative copies) and restatements on spend is visible."""
    priced = priced_usage_in_range(usage, prices, window, ["record_type"])
    return (priced.groupBy(time_key("usage_date", grain).alias("time_key"), "record_type")
            .agg(F.countDistinct("usage_record_id").alias("records"),
                 F.sum("usage_quantity").cast(DBUS).alias("quantity"),
                 F.sum("cost").cast("double").alias("cost_usd")))


def usage_arrival_lag(usage: DataFrame) -> DataFrame:
    """How many days after its usage date each distinct record arrived: records
    and quantity per lag, with the cumulative share of records.  The longest
    lag with real volume is how far back an incremental refresh must look."""
    u = distinct_by(usage.select("usage_record_id", "usage_date", "ingestion_date", "usage_quantity"),
                    "usage_record_id")
    per_lag = (u.groupBy(F.datediff("ingestion_date", "usage_date").alias("lag_days"))
               .agg(F.count("*").alias("records"), F.sum("usage_quantity").cast(DBUS).alias("quantity")))
    running = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    return (per_lag.withColumn("pct_records", pct("records", F.sum("records").over(Window.partitionBy())))
            .withColumn("cumulative_pct_records",
                        pct(F.sum("records").over(running), F.sum("records").over(Window.partitionBy()))))


def idle_cost_by_warehouse(usage: DataFrame, prices: DataFrame, history: DataFrame,
                           window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per warehouse: billed pool cost, the part in hours no statement started
    (idle), the part in hours whose statements weigh nothing, and the idle
    share; this is the cost per-statement allocation cannot place."""
    util = warehouse_hour_utilization(usage, prices, history, window)
    c = F.col("hour_cost_usd")
    agg = (util.groupBy("warehouse_id")
           .agg(F.count("*").alias("billed_hours"), F.sum(c).alias("billed_usd"),
                F.sum(F.when(F.col("status") == "IDLE", c).otherwise(F.lit(0.0))).alias("idle_usd"),
                F.sum(F.when(F.col("status") == "ZERO_WEIGHT", c).otherwise(F.lit(0.0))).alias("zero_weight_usd")))
    return agg.withColumn("idle_pct", pct("idle_usd", "billed_usd"))


def unmapped_principal_spend(usage: DataFrame, prices: DataFrame, mapping: DataFrame,
                             window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Spend that falls back to a raw identity: untagged usage whose run-as
    principal has no active mapping, per principal and ranked by cost, so
    the principals worth mapping next come first.  The ranking sums per
    principal with map-side combine before ordering."""
    priced = priced_usage_in_range(usage, prices, window, ["custom_tags", "identity_metadata"])
    fallback = priced.where(tag_value("custom_tags").isNull()
                            & F.col("identity_metadata.run_as").isNotNull())
    mapped = active_mappings(mapping, window.as_of).select(F.col("principal_name").alias("_p")).distinct()
    rows = (fallback.join(mapped, fallback["identity_metadata.run_as"] == mapped["_p"], "left_anti")
            .withColumn("principal", F.col("identity_metadata.run_as")))
    per = (rows.groupBy("principal")
           .agg(F.countDistinct("usage_record_id").alias("records"),
                F.sum("cost").alias("_cost"), F.sum("usage_quantity").cast(DBUS).alias("dbus")))
    ranks = rank_groups(per, "principal", "_cost", "all")
    return (per.join(ranks, "principal")
            .select("principal", "records", F.col("_cost").cast("double").alias("cost_usd"), "dbus",
                    "cost_rank")
            .orderBy("cost_rank"))


# ---- jobs over a dataset folder ------------------------------------------

def _costs(spark: SparkSession, tables_dir: str, *columns: str, extra: list[str] | None = None) -> DataFrame:
    """Allocated cost per statement with the given columns."""
    t = load_tables(spark, tables_dir)
    amounts = ["query_attributed_dollars_estimation", "query_attributed_dbus_estimation"]
    return cost_per_query(t.usage, t.prices, t.history, DEFAULT_WINDOW, columns=[*columns, *amounts], extra_columns=extra)


def spend_by_day_and_sku_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost and DBUs per SKU."""
    t = load_tables(spark, tables_dir)
    return spend_by_day_and_sku(t.usage, t.prices)


def spend_moving_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily spend."""
    t = load_tables(spark, tables_dir)
    return spend_moving_average(t.usage, t.prices)


def spend_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day linear-trend forecast of daily spend."""
    t = load_tables(spark, tables_dir)
    return spend_forecast(t.usage, t.prices)


def spend_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of unusually high spend per workspace and product."""
    t = load_tables(spark, tables_dir)
    return spend_spikes(t.usage, t.prices)


def warehouse_peak_concurrency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak number of statements in progress per warehouse and day."""
    return warehouse_peak_concurrency(load_tables(spark, tables_dir).history)


def tagged_vs_untagged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly tagged and untagged spend."""
    t = load_tables(spark, tables_dir)
    return tagged_vs_untagged(t.usage, t.prices)


def workspace_segmentation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and DBUs per workspace and product."""
    t = load_tables(spark, tables_dir)
    return workspace_segmentation(t.usage, t.prices, t.workspaces)


def warehouse_query_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-warehouse cost and statement statistics."""
    t = load_tables(spark, tables_dir)
    return warehouse_query_stats(t.usage, t.prices, t.history)


def warehouse_sizing_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undersized and oversized warehouse flags."""
    t = load_tables(spark, tables_dir)
    return warehouse_sizing_flags(t.usage, t.history)


def warehouse_duration_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration quantiles per warehouse."""
    t = load_tables(spark, tables_dir)
    return warehouse_duration_quantiles_approx(t.history)


def approx_distinct_principals_per_tenant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct principals per tagged tenant and month."""
    t = load_tables(spark, tables_dir)
    return approx_distinct_principals_per_tenant(t.usage)


def warehouse_hour_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billed warehouse-hour utilization and allocation status."""
    t = load_tables(spark, tables_dir)
    return warehouse_hour_utilization(t.usage, t.prices, t.history)


def warehouse_uptime_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive billed hours per warehouse."""
    t = load_tables(spark, tables_dir)
    return warehouse_uptime_sessions(t.usage, t.prices, t.history)


def top_costly_queries_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten costliest statements of each day."""
    return top_costly_queries_per_day(_costs(spark, tables_dir, "statement_id", "start_time", "tenant_key"))


def tenant_cost_month_over_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend change per tenant."""
    t = load_tables(spark, tables_dir)
    return tenant_cost_month_over_month(t.usage, t.prices)


def cost_by_statement_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated cost per normalized statement text."""
    return cost_by_statement_text(_costs(spark, tables_dir, "start_time", extra=["statement_text"]))


def cost_per_principal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated cost per executing principal."""
    return cost_per_principal(_costs(spark, tables_dir, "executed_by", "compute_ms"))


def failed_query_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of failed and canceled statements per tenant and month."""
    return failed_query_cost(_costs(spark, tables_dir, "start_time", "execution_status", "tenant_key"))


def cost_by_query_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated cost per query source and day."""
    return cost_by_query_source(_costs(spark, tables_dir, "start_time", "query_source_type", "query_source_id"))


def tenant_chargeback_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly chargeback per tenant: direct tagged spend plus warehouse share."""
    t = load_tables(spark, tables_dir)
    return tenant_chargeback_statement(t.usage, t.prices, t.history)


def net_spend_by_record_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly records, quantity and cost per usage record type."""
    t = load_tables(spark, tables_dir)
    return net_spend_by_record_type(t.usage, t.prices)


def usage_arrival_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of usage arrival lag in days."""
    t = load_tables(spark, tables_dir)
    return usage_arrival_lag(t.usage)


def idle_cost_by_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse cost no statement absorbed, per warehouse."""
    t = load_tables(spark, tables_dir)
    return idle_cost_by_warehouse(t.usage, t.prices, t.history)


def unmapped_principal_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity-fallback spend per unmapped principal, ranked by cost."""
    t = load_tables(spark, tables_dir)
    return unmapped_principal_spend(t.usage, t.prices, t.mapping)
