"""Cost pools per warehouse-hour and their split over statements.

A warehouse-hour's cost is shared by the statements that started in that
hour on that warehouse, in proportion to their compute time.  The plan is
skew-aware: weights are pre-aggregated per (warehouse, hour) with map-side
combine, joined to the one-row-per-key pools, and only then joined back to
the statements, a join that adaptive execution can split when one
warehouse-hour is hot.  No window ever runs over the statements of a
warehouse-hour; the only window runs over per-tenant sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import (
    compute_ms, hour_key, in_date_range, narrow_tags, query_source, query_tenant, queue_ms,
)
from meterline.operators.common import distinct_by, on_dates
from meterline.operators.pricing import DBUS, PRICE_COLUMNS, is_priced, normalize_prices, price_usage

FINISHED = "FINISHED"


def sql_warehouse_usage(usage: DataFrame) -> DataFrame:
    """SQL product usage that names a warehouse, with ``warehouse_id`` lifted."""
    return (usage.where((F.col("billing_origin_product") == F.lit("SQL"))
                        & F.col("usage_metadata.warehouse_id").isNotNull())
            .withColumn("warehouse_id", F.col("usage_metadata.warehouse_id")))


def priced_warehouse_usage(usage: DataFrame, prices: DataFrame, as_of: dt.date,
                           start: dt.date | None = None, end: dt.date | None = None,
                           bounds: str = "closed") -> DataFrame:
    """Distinct SQL warehouse usage records in the date range, priced in USD.

    Filters run before the de-duplication shuffle and reach the Parquet
    scan; only the columns pools need are carried.  Usage that was stored with its
    price is neither de-duplicated nor priced again.
    """
    u = sql_warehouse_usage(usage)
    if start is not None:
        u = u.where(in_date_range("usage_date", start, end))
    keep = ["usage_record_id", "warehouse_id", "workspace_id", "sku_name", "usage_unit",
            "usage_quantity", "usage_start_time", "usage_end_time", "usage_date"]
    if is_priced(usage):
        return u.select(*keep, *PRICE_COLUMNS)
    u = distinct_by(u.select(*keep), "usage_record_id")
    return price_usage(u, normalize_prices(prices, as_of), bounds=bounds)


def warehouse_hour_pools(priced: DataFrame, hour_from: str = "end") -> DataFrame:
    """Cost pools: ``hour_cost_usd`` (double) and ``hour_dbus`` per warehouse
    and hour, across SKUs.  The hour is that of the usage end (or start with
    ``hour_from='start'``).  A record on a price boundary counts per match."""
    if hour_from not in ("end", "start"):
        raise ValueError(f"hour_from must be 'end' or 'start', not {hour_from!r}")
    ts = "usage_end_time" if hour_from == "end" else "usage_start_time"
    return (priced.groupBy("warehouse_id", hour_key(ts).alias("usage_hour"))
            .agg(F.sum("cost").cast("double").alias("hour_cost_usd"),
                 F.sum("usage_quantity").cast(DBUS).alias("hour_dbus")))


def billed_hours(usage: DataFrame, start: dt.date | None = None,
                 end: dt.date | None = None) -> DataFrame:
    """Distinct (warehouse_id, usage_hour) with SQL warehouse billing."""
    u = sql_warehouse_usage(usage)
    if start is not None:
        u = u.where(in_date_range("usage_date", start, end))
    return u.select("warehouse_id", hour_key("usage_end_time").alias("usage_hour")).distinct()


def warehouse_statements(history: DataFrame, start: dt.date | None = None,
                         end: dt.date | None = None, finished_only: bool = False,
                         columns: list[str] | None = None, co_partition: bool = False) -> DataFrame:
    """Distinct statements that ran on a warehouse, with ``warehouse_id``,
    ``query_start_hour`` and the weight ``compute_ms``.

    The date filter is a range on the raw ``start_time`` so it prunes row
    groups, and on ingested tables also whole days.  ``columns`` lists the extra history columns to carry.  With
    ``co_partition`` the rows are hash-partitioned by (warehouse_id,
    query_start_hour) before de-duplication: copies share those keys, so the
    distinct, the hour totals and a join on the hour all reuse that one
    shuffle (see ``allocate_statements``).
    """
    h = history.where(F.col("compute.warehouse_id").isNotNull())
    if start is not None:
        h = on_dates(h, "start_time", start, end)
    if finished_only:
        h = h.where(F.col("execution_status") == F.lit(FINISHED))
    keep = ["statement_id", "start_time", "total_task_duration_ms", "execution_duration_ms"]
    for c in columns or []:
        if c not in keep:
            keep.append(c)
    h = h.select(F.col("compute.warehouse_id").alias("warehouse_id"),
                 *[narrow_tags(c).alias(c) if c == "query_tags" else F.col(c) for c in keep])
    if co_partition:
        h = (h.withColumn("query_start_hour", hour_key("start_time"))
             .repartition("warehouse_id", "query_start_hour"))
        return distinct_by(h, "statement_id").withColumn("compute_ms", compute_ms())
    h = distinct_by(h, "statement_id")
    return h.withColumns({"query_start_hour": hour_key("start_time"), "compute_ms": compute_ms()})


def statement_attributes(stmts: DataFrame, mapped: str | None = None) -> DataFrame:
    """Add queue time, query source (when carried) and the tenant: the query
    tag, else the ``mapped`` tenant column when given, else ``executed_by``."""
    key, method = query_tenant(mapped=mapped)
    cols = {}
    if "waiting_at_capacity_duration_ms" in stmts.columns:
        cols["queue_ms"] = queue_ms()
    if "query_source" in stmts.columns:
        cols["query_source_type"], cols["query_source_id"] = query_source()
    cols["tenant_key"] = key
    cols["tenant_resolution_method"] = method
    return stmts.withColumns(cols)


def hour_table(stmts: DataFrame, pools: DataFrame) -> DataFrame:
    """Per warehouse-hour with both a pool and statements: the pool and the
    total weight ``total_compute_ms_in_hour``."""
    totals = (stmts.groupBy("warehouse_id", "query_start_hour")
              .agg(F.sum("compute_ms").alias("total_compute_ms_in_hour")))
    p = pools.withColumnRenamed("usage_hour", "query_start_hour")
    return p.join(totals, ["warehouse_id", "query_start_hour"], "inner")


def allocate_statements(stmts: DataFrame, pools: DataFrame) -> DataFrame:
    """Each statement's share of its start hour's pool.

    ``dollars = (compute_ms / total) * hour_cost_usd`` and the same for DBUs,
    0 when the hour's total weight is 0.  Statements whose hour has no pool
    are dropped (inner join), as are pools with no statement.
    """
    hours = hour_table(stmts, pools)
    j = stmts.join(hours, ["warehouse_id", "query_start_hour"], "inner")
    share = F.col("compute_ms").cast("double") / F.col("total_compute_ms_in_hour").cast("double")
    zero = F.col("total_compute_ms_in_hour") == 0
    dbus = F.col("hour_dbus").cast("double")
    return j.withColumns({
        "hour_dbus": dbus,
        "query_attributed_dollars_estimation": F.when(zero, F.lit(0.0)).otherwise(share * F.col("hour_cost_usd")),
        "query_attributed_dbus_estimation": F.when(zero, F.lit(0.0)).otherwise(share * dbus),
    })


def tenant_hour_allocation(stmts: DataFrame, pools: DataFrame) -> DataFrame:
    """Allocated cost per (tenant_key, warehouse, hour, resolution method).

    Statements are first summed per tenant and hour (map-side combine), so
    only those sums meet the pools.  Hours with no pool or with a total
    weight of 0 are absent; within an hour the allocations add up to the pool.
    """
    per_tenant = (stmts.groupBy("tenant_key", "warehouse_id", "query_start_hour",
                                F.col("tenant_resolution_method").alias("resolution_method"))
                  .agg(F.count("*").alias("queries"),
                       F.sum("compute_ms").alias("tenant_compute_ms")))
    # The hour total is a window over the per-tenant sums: a warehouse-hour
    # partition holds one row per tenant and method active in it, never the
    # statements themselves, and the statements are scanned once.
    hour = Window.partitionBy("warehouse_id", "query_start_hour")
    per_tenant = per_tenant.withColumn("total_compute_ms_in_hour", F.sum("tenant_compute_ms").over(hour))
    p = pools.withColumnRenamed("usage_hour", "query_start_hour")
    j = (per_tenant.where(F.col("total_compute_ms_in_hour") != 0)
         .join(p, ["warehouse_id", "query_start_hour"], "inner"))
    share = F.col("tenant_compute_ms").cast("double") / F.col("total_compute_ms_in_hour").cast("double")
    return (j.select(
        "tenant_key", "warehouse_id", F.col("query_start_hour").alias("query_hour"),
        "resolution_method", "queries", "tenant_compute_ms", "total_compute_ms_in_hour",
        (share * F.col("hour_cost_usd")).alias("allocated_cost_usd"),
        (share * F.col("hour_dbus").cast("double")).alias("allocated_dbus")))
