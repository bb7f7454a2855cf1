"""The cost reports: warehouse spend, tenant spend, query-share allocation,
per-statement cost, untagged spend and serverless-versus-classic cost.

Each report is a pure function of DataFrames plus a ``*_job(spark,
tables_dir)`` wrapper that loads the tables of a dataset folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import (
    attribution_tier, in_date_range, is_tagged, multi_select, narrow_tags, tag_tenant, time_agg_key,
    time_key,
)
from meterline.operators.allocation import (
    allocate_statements, priced_warehouse_usage, statement_attributes,
    tenant_hour_allocation, warehouse_hour_pools, warehouse_statements,
)
from meterline.operators.common import distinct_by, materialize
from meterline.operators.ranking import (
    data_bar, min_max_bounds, parse_top_n, rank_groups, scaled_pct, top_n_with_other,
)
from meterline.operators.pricing import DBUS, PRICE_COLUMNS, is_priced, normalize_prices, price_usage
from meterline.operators.tenants import map_statement_principals
from meterline.operators.rollups import rollup_allocations, share_of_period
from meterline.operators.warehouses import (
    enrich_by_id, latest_snapshot, restrict_to_warehouses, vm_cost,
)
from meterline.session import apply_job_conf
from meterline.sources.tables import Tables
from meterline.window import DEFAULT_WINDOW, ReportWindow

OTHER_TENANTS = "Other (not top-N)"


def priced_usage_in_range(usage: DataFrame, prices: DataFrame, window: ReportWindow,
                          columns: list[str], bounds: str = "closed") -> DataFrame:
    """Distinct usage records of every product in the range, priced in USD.

    Usage that was stored with its price is neither de-duplicated nor priced again."""
    keep = ["usage_record_id", "sku_name", "usage_unit", "usage_quantity", "usage_end_time",
            "usage_date"]
    keep += [c for c in columns if c not in keep]
    cols = [narrow_tags(c).alias(c) if c == "custom_tags" else F.col(c) for c in keep]
    u = usage.where(in_date_range("usage_date", window.start, window.end))
    if is_priced(usage):
        return u.select(*cols, *PRICE_COLUMNS)
    u = distinct_by(u.select(*cols), "usage_record_id")
    return price_usage(u, normalize_prices(prices, window.as_of), bounds=bounds)


# ---- warehouse cost ------------------------------------------------------

def warehouse_cost(usage: DataFrame, prices: DataFrame, warehouses: DataFrame,
                   window: ReportWindow = DEFAULT_WINDOW, grain: str = "Month",
                   warehouse_ids=None, workspace_ids=None) -> DataFrame:
    """SQL warehouse spend per period, warehouse, workspace and SKU, with the
    warehouse's latest name, type, size and status.

    Usage is summed per (period, warehouse id, workspace, SKU) before the
    attributes are looked up, so the lookup touches the aggregate only; a
    second, tiny aggregate merges rows that a reused warehouse id repeats.
    """
    u = usage.where(multi_select("workspace_id", workspace_ids)
                    & multi_select("usage_metadata.warehouse_id", warehouse_ids))
    priced = priced_warehouse_usage(u, prices, window.as_of, window.start, window.end)
    agg = (priced.groupBy(time_key("usage_date", grain).alias("time_key"), "warehouse_id",
                          "workspace_id", "sku_name")
           .agg(F.sum("cost").alias("cost"), F.sum("usage_quantity").alias("dbus")))
    named = enrich_by_id(agg, latest_snapshot(warehouses))
    keys = ["time_key", "warehouse_id", "warehouse_name", "warehouse_type", "warehouse_size",
            "wh_status", "workspace_id", "sku_name"]
    return (named.groupBy(*keys)
            .agg(F.sum("cost").cast("double").alias("cost_usd"),
                 F.sum("dbus").cast(DBUS).alias("dbus"))
            .orderBy("time_key", F.desc("cost_usd")))


# ---- tenant cost by tag --------------------------------------------------

def tenant_cost_by_tag(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                       grain: str = "Month", top_n_tenants: int = 10) -> DataFrame:
    """Spend on all products per period and tenant tag; tenants outside the
    ``top_n_tenants`` costliest over the whole range fold into one bucket.

    ``Untagged`` competes for a top slot and ``is_tagged`` stays in the key,
    so the folded bucket can hold a tagged and an untagged row per period.
    The per-period aggregate is checkpointed once; the top-N is a
    distributed ``takeOrdered`` over one row per tenant and is broadcast
    back (it holds at most N rows).
    """
    priced = priced_usage_in_range(usage, prices, window, ["custom_tags"])
    per_period = (priced.groupBy(time_key("usage_date", grain).alias("time_key"),
                                 tag_tenant().alias("tenant"), is_tagged().alias("is_tagged"))
                  .agg(F.sum("cost").alias("cost"), F.sum("usage_quantity").alias("dbus")))
    per_period = materialize(per_period)
    folded = top_n_with_other(per_period, "tenant", "cost", top_n_tenants, OTHER_TENANTS)
    return (folded.groupBy("time_key", "tenant", "is_tagged")
            .agg(F.sum("cost").cast("double").alias("cost_usd"),
                 F.sum("dbus").cast(DBUS).alias("dbus"))
            .withColumn("tag_resolution_method", F.lit("TAG"))
            .orderBy("time_key", F.desc("cost_usd")))


# ---- query-share allocation ----------------------------------------------

def _pools(usage, prices, window, hour_from="end"):
    priced = priced_warehouse_usage(usage, prices, window.as_of, window.start, window.end)
    return warehouse_hour_pools(priced, hour_from=hour_from)


def tenant_cost_by_query_share(usage: DataFrame, prices: DataFrame, history: DataFrame,
                               warehouses: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                               grain: str = "Month", warehouse_ids=None,
                               mapping: DataFrame | None = None) -> DataFrame:
    """Shared warehouse cost split between tenants by the compute time of
    their finished statements, rolled up per period.

    Hours with no pool, or whose statements weigh 0 in total, allocate
    nothing.  ``mapping`` adds the optional middle tier (executed_by mapped
    to an active tenant); a principal with several active tenants counts for
    the one that took effect last, so no statement is weighed twice.
    """
    usage = usage.where(multi_select("usage_metadata.warehouse_id", warehouse_ids))
    history = history.where(multi_select("compute.warehouse_id", warehouse_ids))
    pools = _pools(usage, prices, window)
    stmts = warehouse_statements(history, window.start, window.end, finished_only=True,
                                 columns=["executed_by", "query_tags"])
    stmts = _with_tenant(stmts, mapping, window.as_of, one_tenant=True)
    alloc = tenant_hour_allocation(stmts, pools)
    per_period = (alloc.groupBy(time_key("query_hour", grain).alias("time_key"), "tenant_key",
                                "warehouse_id", "resolution_method")
                  .agg(F.sum("allocated_cost_usd").alias("cost_usd"),
                       F.sum("allocated_dbus").alias("dbus"),
                       F.sum("queries").alias("total_queries"),
                       F.sum("tenant_compute_ms").alias("total_compute_ms")))
    named = enrich_by_id(per_period, latest_snapshot(warehouses))
    return (rollup_allocations(named, ["time_key", "tenant_key", "warehouse_id", "warehouse_name",
                                       "resolution_method"])
            .withColumn("allocation_method", F.lit("QUERY_SHARE"))
            .orderBy("time_key", F.desc("cost_usd")))


def _with_tenant(stmts: DataFrame, mapping: DataFrame | None, as_of: dt.date,
                 one_tenant: bool = False) -> DataFrame:
    if mapping is not None:
        stmts = map_statement_principals(stmts, mapping, as_of, one_tenant)
        return statement_attributes(stmts, mapped="mapped_tenant_id")
    return statement_attributes(stmts)


COST_PER_QUERY_COLUMNS = [
    "statement_id", "workspace_id", "warehouse_id", "query_start_hour", "start_time", "end_time",
    "executed_by", "execution_status", "client_application", "from_result_cache",
    "query_source_type", "query_source_id", "tenant_key", "tenant_resolution_method",
    "compute_ms", "execution_duration_ms", "total_duration_ms", "total_task_duration_ms",
    "queue_ms", "read_rows", "produced_rows", "read_bytes", "written_bytes",
    "spilled_local_bytes", "hour_cost_usd", "hour_dbus", "total_compute_ms_in_hour",
    "query_attributed_dollars_estimation", "query_attributed_dbus_estimation",
]

# Statement columns behind those that don't come from a column of the same name.
DERIVED_FROM = {
    "query_source_type": ["query_source"], "query_source_id": ["query_source"],
    "queue_ms": ["waiting_at_capacity_duration_ms"],
}

STATEMENT_COLUMNS = [
    "workspace_id", "end_time", "executed_by", "execution_status", "client_application",
    "from_result_cache", "total_duration_ms", "waiting_at_capacity_duration_ms", "read_rows",
    "produced_rows", "read_bytes", "written_bytes", "spilled_local_bytes", "query_source",
    "query_tags",
]


def cost_per_query(usage: DataFrame, prices: DataFrame, history: DataFrame,
                   window: ReportWindow = DEFAULT_WINDOW, warehouse_ids=None,
                   mapping: DataFrame | None = None, hour_from: str = "end",
                   extra_columns: list[str] | None = None, layout: str = "skew_safe",
                   columns: list[str] | None = None) -> DataFrame:
    """Estimated dollars and DBUs of every warehouse statement, of any status,
    by its compute-time share of its start hour's pool.

    Statements whose start hour has no pool are absent; in an hour whose
    total weight is 0 every statement gets 0.  ``hour_from='start'`` keys
    pools by the usage start hour instead of the end hour.

    ``layout`` chooses how statements move: ``'skew_safe'`` (default)
    de-duplicates by a hash of the whole row and joins the hour table in a
    second shuffle that adaptive execution can split when one warehouse-hour
    is hot; ``'co_partitioned'`` shuffles statements once by (warehouse,
    hour) and lets de-duplication, hour totals and the join reuse it, which
    is cheaper when no single warehouse-hour dominates.

    ``columns`` limits the result to some of its columns.  Only what they derive
    from is read and shuffled, as de-duplication would keep any other column alive.
    """
    chosen = COST_PER_QUERY_COLUMNS if columns is None else columns
    inputs = {i for c in chosen for i in DERIVED_FROM.get(c, [c])} | {"executed_by", "query_tags"}
    if layout not in ("skew_safe", "co_partitioned"):
        raise ValueError(f"layout must be 'skew_safe' or 'co_partitioned', not {layout!r}")
    usage = usage.where(multi_select("usage_metadata.warehouse_id", warehouse_ids))
    history = history.where(multi_select("compute.warehouse_id", warehouse_ids))
    pools = _pools(usage, prices, window, hour_from=hour_from)
    stmts = warehouse_statements(history, window.start, window.end,
                                 columns=[c for c in STATEMENT_COLUMNS if c in inputs] + list(extra_columns or []),
                                 co_partition=layout == "co_partitioned")
    out = allocate_statements(stmts, pools)
    # The tenant is attached after the split, so a statement repeated by
    # several mappings keeps its own share instead of inflating the hour.
    out = _with_tenant(out, mapping, window.as_of)
    return out.select(*chosen, *(extra_columns or []))


# ---- untagged spend ------------------------------------------------------

def untagged_spend(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                   grain: str = "Month", include_sku: bool = False) -> DataFrame:
    """Spend on all products per period, product and attribution tier, with
    each row's share of its period.

    Rows are summed per SKU too; the SKU is dropped from the output unless
    ``include_sku`` is set, so visible keys can repeat.  The period total is
    a window over the small aggregate, partitioned by period.
    """
    priced = priced_usage_in_range(usage, prices, window,
                                   ["billing_origin_product", "custom_tags", "identity_metadata"])
    agg = (priced.groupBy(time_key("usage_date", grain).alias("time_key"),
                          "billing_origin_product", "sku_name",
                          attribution_tier().alias("resolution_method"))
           .agg(F.sum("cost").alias("cost_usd"), F.sum("usage_quantity").cast(DBUS).alias("dbus")))
    out = share_of_period(agg, "time_key", "cost_usd", "total_cost_in_period", "pct_of_total")
    cols = ["time_key", "billing_origin_product"] + (["sku_name"] if include_sku else []) + [
        "resolution_method", "cost_usd", "dbus", "total_cost_in_period", "pct_of_total"]
    return out.select(*cols).orderBy("time_key", "resolution_method", F.desc("cost_usd"))


# ---- serverless versus classic -------------------------------------------

def serverless_vs_classic(usage: DataFrame, prices: DataFrame, history: DataFrame,
                          warehouses: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                          rate_per_node_hour: float = 0.0, warehouse_ids=None) -> DataFrame:
    """Full cost per warehouse: DBU cost plus estimated VM cost of billed
    hours and of idle hours (billed hours minus hours with a finished
    statement start).  Serverless warehouses carry no VM cost.

    Billed hours are the rows of the hourly pools, so the distinct count is a
    plain count over an aggregate, with no second distinct aggregation.
    """
    usage = usage.where(multi_select("usage_metadata.warehouse_id", warehouse_ids))
    history = history.where(multi_select("compute.warehouse_id", warehouse_ids))
    priced = priced_warehouse_usage(usage, prices, window.as_of, window.start, window.end)
    hours = (priced.groupBy("warehouse_id", F.date_trunc("hour", "usage_end_time").alias("h"))
             .agg(F.sum("cost").alias("cost"), F.sum("usage_quantity").alias("dbus")))
    wh = (hours.groupBy("warehouse_id")
          .agg(F.sum("dbus").cast(DBUS).alias("total_dbus"), F.sum("cost").alias("_cost"),
               F.count("*").alias("billed_hours")))
    active = (warehouse_statements(history, window.start, window.end, finished_only=True)
              .select("warehouse_id", "query_start_hour").distinct()
              .groupBy("warehouse_id").agg(F.count("*").alias("active_query_hours")))
    j = enrich_by_id(wh, latest_snapshot(warehouses), unknown_status=False)
    j = j.join(active, "warehouse_id", "left")
    return (vm_cost(j, rate_per_node_hour)
            .select("warehouse_id", "warehouse_name", "warehouse_type", "warehouse_size",
                    "node_count", "total_dbus", "dbu_cost_usd", "billed_hours",
                    "active_query_hours", "estimated_idle_hours", "estimated_vm_cost_usd",
                    "estimated_idle_vm_cost_usd", "total_estimated_cost_usd", "cost_model_label")
            .orderBy(F.desc("total_estimated_cost_usd")))


# ---- per-statement detail ------------------------------------------------

# Ranking dimensions and the statement column each ranks by.
TOP_N_DIMENSIONS = {
    "Executed By": "executed_by",
    "Tenant": "tenant_key",
    "Source Type": "query_source_type",
    "Object Id": "query_source_id",
    "Statement Id": "statement_id",
}

# Grouping labels and the column each shows; Warehouse Name is the
# ``<name> (id:<id>)`` label.
GROUP_KEYS = {
    "Warehouse Name": "warehouse_name_display",
    "User": "executed_by",
    "Tenant": "tenant_key",
    "Source Type": "query_source_type",
    "Object Id": "query_source_id",
    "Client": "client_application",
    "Workspace Id": "workspace_id",
}

DETAIL_COLUMNS = [
    "statement_id", "workspace_id", "warehouse_id", "query_start_hour", "start_time", "end_time",
    "executed_by", "execution_status", "client_application", "from_result_cache", "compute_ms",
    "execution_duration_ms", "total_duration_ms", "total_task_duration_ms", "queue_ms",
    "query_source_type", "query_source_id", "tenant_key", "tenant_resolution_method",
    "hour_cost_usd", "hour_dbus", "total_compute_ms_in_hour",
    "query_attributed_dollars_estimation", "query_attributed_dbus_estimation",
    "warehouse_name_display", "is_warehouse_deleted", "query_attributed_dollars_with_discount",
    "cost_rank", "group_key_value", "time_agg_key", "fully_loaded_max_usd", "fully_loaded_min_usd",
    "allocated_dollars_bar_html", "fully_loaded_max_dbus", "fully_loaded_min_dbus",
    "allocated_dbus_bar_html",
]


def query_statement_detail(usage: DataFrame, prices: DataFrame, history: DataFrame,
                           warehouses: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                           workspace_ids=None, warehouse_ids=None, warehouse_names=None,
                           tenant_keys=None, statement_ids=None, discount: float = 0.0,
                           top_n="25", top_n_dimension: str = "Statement Id",
                           group_key: str = "Warehouse Name", date_agg_level: str = "DAY",
                           costs: DataFrame | None = None) -> DataFrame:
    """Per-statement cost detail for the cost-per-query page.

    Order of work: allocate every statement's cost (only the warehouse-id
    filter is pushed below the allocation; tenant, statement and workspace
    filters would change the hour totals), filter, rank groups of the chosen
    dimension by summed discounted cost, attach the latest warehouse row of
    the selected warehouse labels (the label filter applies before the
    latest row is picked, so an old name selects the old row), keep the top
    N groups, then scale the data bars over what is left.  The whole last
    day of the range is kept.  ``top_n`` is an integer, ``all`` or anything
    else (which keeps nothing).  The discount is a double fraction of dollars.

    ``costs`` may be the stored per-statement cost table (read with
    ``read_query_costs(..., full=True)``): the report then reads it instead
    of allocating, and needs no materialization of its own.
    """
    stored = costs is not None
    if stored:
        costs = costs.where(multi_select("warehouse_id", warehouse_ids))
    else:
        costs = cost_per_query(usage, prices, history, window, warehouse_ids=warehouse_ids)
    rows = costs.where(F.col("query_attributed_dollars_estimation").isNotNull()
                       & multi_select("workspace_id", workspace_ids)
                       & multi_select("tenant_key", tenant_keys)
                       & multi_select("statement_id", statement_ids))
    rows = rows.withColumn("query_attributed_dollars_with_discount",
                           F.col("query_attributed_dollars_estimation") * F.lit(1.0 - float(discount)))
    dim = TOP_N_DIMENSIONS.get(top_n_dimension, "statement_id")
    rows = rows.withColumn("_rank_key", F.coalesce(F.col(dim), F.col("statement_id")))
    # Allocation is the expensive part and feeds the ranking, the bar bounds
    # and the output: compute it once (a stored table is already computed).
    if not stored:
        rows = materialize(rows)
    ranks = rank_groups(rows, "_rank_key", "query_attributed_dollars_with_discount", top_n)
    detail = (restrict_to_warehouses(rows, warehouses, warehouse_names)
              .join(ranks, "_rank_key", "inner"))
    gk = GROUP_KEYS.get(group_key, "warehouse_name_display")
    detail = (detail.withColumn("group_key_value", F.col(gk).cast("string"))
              .withColumn("time_agg_key", time_agg_key("query_start_hour", date_agg_level)))
    (lo_usd, hi_usd), (lo_dbu, hi_dbu) = min_max_bounds(
        detail, "query_attributed_dollars_with_discount", "query_attributed_dbus_estimation")
    usd = F.col("query_attributed_dollars_with_discount")
    dbu = F.col("query_attributed_dbus_estimation")
    out = (detail
           .withColumn("fully_loaded_max_usd", F.lit(hi_usd).cast("double"))
           .withColumn("fully_loaded_min_usd", F.lit(lo_usd).cast("double"))
           .withColumn("allocated_dollars_bar_html", data_bar(usd, scaled_pct(usd, lo_usd, hi_usd), "#4C78A8"))
           .withColumn("fully_loaded_max_dbus", F.lit(hi_dbu).cast("double"))
           .withColumn("fully_loaded_min_dbus", F.lit(lo_dbu).cast("double"))
           .withColumn("allocated_dbus_bar_html", data_bar(dbu, scaled_pct(dbu, lo_dbu, hi_dbu), "#F58518")))
    return out.select(*DETAIL_COLUMNS).orderBy("cost_rank", F.desc("query_attributed_dollars_with_discount"))


# ---- jobs over a dataset folder ------------------------------------------

def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Apply the job settings and open the tables of a dataset folder."""
    apply_job_conf(spark)
    return Tables(spark, tables_dir)


def warehouse_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly SQL warehouse spend per warehouse, workspace and SKU."""
    t = load_tables(spark, tables_dir)
    return warehouse_cost(t.usage, t.prices, t.warehouses, DEFAULT_WINDOW, grain="Month")


def tenant_cost_by_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend by tenant tag, top ten tenants kept."""
    t = load_tables(spark, tables_dir)
    return tenant_cost_by_tag(t.usage, t.prices, DEFAULT_WINDOW, grain="Month", top_n_tenants=10)


def tenant_cost_by_query_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly warehouse cost per tenant by finished-statement compute share."""
    t = load_tables(spark, tables_dir)
    return tenant_cost_by_query_share(t.usage, t.prices, t.history, t.warehouses, DEFAULT_WINDOW,
                                      grain="Month")


def cost_per_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars and DBUs per warehouse statement."""
    t = load_tables(spark, tables_dir)
    return cost_per_query(t.usage, t.prices, t.history, DEFAULT_WINDOW)


def cost_per_query_with_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-statement cost with executed_by mapped to an active tenant."""
    t = load_tables(spark, tables_dir)
    return cost_per_query(t.usage, t.prices, t.history, DEFAULT_WINDOW, mapping=t.mapping).select(
        "statement_id", "tenant_key", "tenant_resolution_method",
        "query_attributed_dollars_estimation", "query_attributed_dbus_estimation")


def cost_per_query_start_hour_pools_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-statement cost with pools keyed by the usage start hour."""
    t = load_tables(spark, tables_dir)
    return cost_per_query(t.usage, t.prices, t.history, DEFAULT_WINDOW, hour_from="start").select(
        "statement_id", "warehouse_id", "query_start_hour",
        "query_attributed_dollars_estimation", "query_attributed_dbus_estimation")


def untagged_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend by attribution tier with shares of the month."""
    t = load_tables(spark, tables_dir)
    return untagged_spend(t.usage, t.prices, DEFAULT_WINDOW, grain="Month")


def serverless_vs_classic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-warehouse DBU plus VM cost at 2 USD per node-hour."""
    t = load_tables(spark, tables_dir)
    return serverless_vs_classic(t.usage, t.prices, t.history, t.warehouses, DEFAULT_WINDOW,
                                 rate_per_node_hour=2.0)


def tenant_hour_allocation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated cost per tenant and warehouse-hour, before any roll-up."""
    t = load_tables(spark, tables_dir)
    w = DEFAULT_WINDOW
    pools = _pools(t.usage, t.prices, w)
    stmts = warehouse_statements(t.history, w.start, w.end, finished_only=True,
                                 columns=["executed_by", "query_tags"])
    return tenant_hour_allocation(statement_attributes(stmts), pools)


def query_statement_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-per-query detail: all filters open, 15 % discount, every
    statement ranked by tenant, labelled by warehouse, by day."""
    t = load_tables(spark, tables_dir)
    return query_statement_detail(t.usage, t.prices, t.history, t.warehouses, DEFAULT_WINDOW,
                                  discount=0.15, top_n="all", top_n_dimension="Tenant",
                                  group_key="Warehouse Name", date_agg_level="DAY")
