"""The dashboard's spend pages, refreshed together from one pass over usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import multi_select, tag_tenant, time_key
from meterline.operators.pricing import DBUS
from meterline.plans.reports import load_tables, priced_usage_in_range
from meterline.session import scratch_path
from meterline.window import DEFAULT_WINDOW, ReportWindow

# Each page and the column that labels its rows.
PAGES = {
    "Cost Overview": "sku_name",
    "Cost by Tenant": "tenant",
    "Workspace Segmentation": "workspace_id",
    "Warehouse Monitoring": "warehouse_id",
}


def dashboard_pages(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW, grain: str = "Week",
                    workspace_ids=None, warehouse_ids=None) -> DataFrame:
    """Spend per page, period and label, on all products in the range.

    Usage is priced once and added up over all labels together; the pages are
    grouping sets of that small result.  The warehouse page covers SQL usage that
    names a warehouse, so only the other pages have equal totals."""
    usage = usage.where(multi_select("workspace_id", workspace_ids) & multi_select("usage_metadata.warehouse_id", warehouse_ids))
    usage = usage.withColumn("warehouse_id", F.when(F.col("billing_origin_product") == "SQL", F.col("usage_metadata.warehouse_id")))
    priced = priced_usage_in_range(usage, prices, window, ["workspace_id", "warehouse_id", "custom_tags"])
    labels = list(PAGES.values())
    together = (priced.withColumns({"time_key": time_key("usage_date", grain), "tenant": tag_tenant()})
                .groupBy("time_key", *labels).agg(F.sum("cost").alias("cost"), F.sum("usage_quantity").alias("dbus")))
    pages = together.groupingSets([["time_key", label] for label in labels], "time_key", *labels).agg(
        F.sum("cost").cast("double").alias("cost_usd"), F.sum("dbus").cast(DBUS).alias("dbus"),
        *[F.grouping(label).alias(f"_{label}") for label in labels])
    of_page = lambda value: F.coalesce(*[F.when(F.col(f"_{label}") == 0, value(page, label)) for page, label in PAGES.items()])
    return (pages.select(of_page(lambda page, _: F.lit(page)).alias("page"), "time_key", of_page(lambda _, label: F.col(label)).alias("label"), "cost_usd", "dbus")
            .where((F.col("page") != "Warehouse Monitoring") | F.col("label").isNotNull()))


def dashboard_refresh(usage: DataFrame, prices: DataFrame, window: ReportWindow = DEFAULT_WINDOW, grain: str = "Week",
                      workspace_ids=None, warehouse_ids=None, path: str | None = None) -> DataFrame:
    """Store the pages under ``path``, one folder each, and return them.

    ``path`` must be new; without one, they go to the shared scratch folder."""
    path = path or scratch_path(usage.sparkSession, "dashboard")
    pages = dashboard_pages(usage, prices, window, grain, workspace_ids, warehouse_ids)
    pages.write.mode("errorifexists").partitionBy("page").parquet(path)
    return usage.sparkSession.read.schema(pages.schema).parquet(path).select(*pages.columns)


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All spend pages by week."""
    t = load_tables(spark, tables_dir)
    return dashboard_refresh(t.usage, t.prices)
