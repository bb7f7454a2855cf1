"""Every packaged job by name, each a function of (spark, tables_dir)."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import checks, daily_run, dashboard, insights, invoices, reports, stages, stored, tenancy
from meterline.window import ReportWindow

JOBS = {
    # reports
    "warehouse_cost": reports.warehouse_cost_job,
    "tenant_cost_by_tag": reports.tenant_cost_by_tag_job,
    "tenant_cost_by_query_share": reports.tenant_cost_by_query_share_job,
    "cost_per_query": reports.cost_per_query_job,
    "cost_per_query_with_mapping": reports.cost_per_query_with_mapping_job,
    "cost_per_query_start_hour_pools": reports.cost_per_query_start_hour_pools_job,
    "untagged_spend": reports.untagged_spend_job,
    "serverless_vs_classic": reports.serverless_vs_classic_job,
    "tenant_hour_allocation": reports.tenant_hour_allocation_job,
    "query_statement_detail": reports.query_statement_detail_job,
    "dashboard_refresh": dashboard.dashboard_refresh_job,
    "tenant_invoices": invoices.tenant_invoices_job,
    # stages and diagnostics
    "normalized_prices": stages.normalized_prices_job,
    "priced_usage": stages.priced_usage_job,
    "priced_usage_half_open": stages.priced_usage_half_open_job,
    "warehouse_hour_pools": stages.warehouse_hour_pools_job,
    "billed_warehouse_hours": stages.billed_warehouse_hours_job,
    "orphan_queries": stages.orphan_queries_job,
    "query_attribution_keys": stages.query_attribution_keys_job,
    "warehouse_snapshot": stages.warehouse_snapshot_job,
    "reused_warehouse_ids": stages.reused_warehouse_ids_job,
    "unpriced_usage": stages.unpriced_usage_job,
    "price_boundary_double_counts": stages.price_boundary_double_counts_job,
    "hour_weight_totals": stages.hour_weight_totals_job,
    "warehouse_activity_hours": stages.warehouse_activity_hours_job,
    "current_rate_costs": stages.current_rate_costs_job,
    # insights
    "spend_by_day_and_sku": insights.spend_by_day_and_sku_job,
    "spend_moving_average": insights.spend_moving_average_job,
    "spend_forecast": insights.spend_forecast_job,
    "spend_spikes": insights.spend_spikes_job,
    "tagged_vs_untagged": insights.tagged_vs_untagged_job,
    "workspace_segmentation": insights.workspace_segmentation_job,
    "warehouse_query_stats": insights.warehouse_query_stats_job,
    "warehouse_peak_concurrency": insights.warehouse_peak_concurrency_job,
    "warehouse_sizing_flags": insights.warehouse_sizing_flags_job,
    "warehouse_duration_quantiles_approx": insights.warehouse_duration_quantiles_approx_job,
    "approx_distinct_principals_per_tenant": insights.approx_distinct_principals_per_tenant_job,
    "warehouse_hour_utilization": insights.warehouse_hour_utilization_job,
    "warehouse_uptime_sessions": insights.warehouse_uptime_sessions_job,
    "top_costly_queries_per_day": insights.top_costly_queries_per_day_job,
    "tenant_cost_month_over_month": insights.tenant_cost_month_over_month_job,
    "cost_by_statement_text": insights.cost_by_statement_text_job,
    "cost_per_principal": insights.cost_per_principal_job,
    "failed_query_cost": insights.failed_query_cost_job,
    "cost_by_query_source": insights.cost_by_query_source_job,
    "tenant_chargeback_statement": insights.tenant_chargeback_statement_job,
    "net_spend_by_record_type": insights.net_spend_by_record_type_job,
    "usage_arrival_lag": insights.usage_arrival_lag_job,
    "idle_cost_by_warehouse": insights.idle_cost_by_warehouse_job,
    "unmapped_principal_spend": insights.unmapped_principal_spend_job,
    # checks
    "billing_total_check": checks.billing_total_check_job,
    "reconcile_allocation": checks.reconcile_allocation_job,
    "tagging_hygiene": checks.tagging_hygiene_job,
    "orphaned_query_count": checks.orphaned_query_count_job,
    "query_tag_coverage": checks.query_tag_coverage_job,
    "resolver_summary": checks.resolver_summary_job,
    "self_check_report": checks.self_check_report_job,
    # tenancy
    "resolve_tenants": tenancy.resolve_tenants_job,
    "resolve_tenants_as_of_usage_date": tenancy.resolve_tenants_as_of_usage_date_job,
    "resolved_tenant_spend": tenancy.resolved_tenant_spend_job,
    "suggest_principal_mappings": tenancy.suggest_principal_mappings_job,
    "list_active_mappings": tenancy.list_active_mappings_job,
    "mapping_overlaps": tenancy.mapping_overlaps_job,
    "mapping_name_mismatches": tenancy.mapping_name_mismatches_job,
    "load_tenant_mapping": tenancy.load_tenant_mapping_job,
    "reassign_principals": tenancy.reassign_principals_job,
    # ingestion and stored costs
    "ingest_billing_usage": stored.ingest_billing_usage_job,
    "ingest_query_history": stored.ingest_query_history_job,
    "materialize_query_costs": stored.materialize_query_costs_job,
    "upsert_query_costs": stored.upsert_query_costs_job,
    "refresh_query_costs": stored.refresh_query_costs_job,
    "chargeback_daily_run": daily_run.chargeback_daily_run_job,
}

# Reports that take a date range and options of their own.
REPORTS = {
    "warehouse_cost": reports.warehouse_cost,
    "tenant_cost_by_tag": reports.tenant_cost_by_tag,
    "tenant_cost_by_query_share": reports.tenant_cost_by_query_share,
    "cost_per_query": reports.cost_per_query,
    "untagged_spend": reports.untagged_spend,
    "serverless_vs_classic": reports.serverless_vs_classic,
    "query_statement_detail": reports.query_statement_detail,
    "dashboard_refresh": dashboard.dashboard_refresh,
}
_GIVEN = ("usage", "prices", "history", "warehouses", "window", "mapping", "costs", "extra_columns")


def report_options(name: str) -> list[str]:
    """Options of a report besides its tables and date range."""
    return [p for p in inspect.signature(REPORTS[name]).parameters if p not in _GIVEN] if name in REPORTS else []


def run_report(spark: SparkSession, name: str, tables_dir: str, window: ReportWindow, options: dict[str, str]) -> DataFrame:
    """Run a report over its tables with options given as text.

    A value becomes a number or truth value where the option's default is one,
    and a list at commas where the option's name is plural.
    """
    parameters = inspect.signature(REPORTS[name]).parameters
    given: dict[str, object] = {}
    for option, value in options.items():
        if option not in report_options(name):
            raise ValueError(f"{name} has no option {option!r}; it has {', '.join(report_options(name))}")
        default = parameters[option].default
        if isinstance(default, bool):
            given[option] = value.lower() in ("true", "yes", "1")
        elif isinstance(default, (int, float)):
            given[option] = type(default)(value)
        else:
            given[option] = value.split(",") if option.endswith(("_ids", "_names", "_keys")) else int(value) if value.isdigit() else value
    tables = reports.load_tables(spark, tables_dir)
    own = {p: getattr(tables, p) for p in ("usage", "prices", "history", "warehouses") if p in parameters}
    return REPORTS[name](**own, window=window, **given)
