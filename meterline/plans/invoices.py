"""Monthly invoices per tenant that never change once issued.

A record is invoiced in the month in which it arrives.  If it belongs to an
earlier month, it is an adjustment there, so late records and corrections leave
past invoices alone.  Issued invoices stand in a ledger that is only added to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import date_lit, narrow_tags, tag_tenant
from meterline.operators.common import distinct_by, materialize
from meterline.operators.pricing import COST, normalize_prices, price_usage
from meterline.plans.reports import load_tables
from meterline.session import scratch_path
from meterline.sources.table_store import path_exists
from meterline.window import DEFAULT_WINDOW

AMOUNTS = ["current", "adjustment"]


def invoice_lines(usage: DataFrame, prices: DataFrame, as_of: dt.date) -> DataFrame:
    """Exact ``current`` and ``adjustment`` amounts per month of arrival and tenant tag."""
    columns = ["usage_record_id", "sku_name", "usage_unit", "usage_quantity", "usage_end_time", "usage_date", "ingestion_date"]
    rows = distinct_by(usage.select(*columns, narrow_tags("custom_tags").alias("custom_tags")), "usage_record_id")
    month = F.trunc("ingestion_date", "month")
    late = F.trunc("usage_date", "month") < month
    amount = lambda which: F.sum(F.when(which, F.col("cost")).otherwise(F.lit(0).cast(COST))).cast(COST)
    return (price_usage(rows, normalize_prices(prices, as_of)).groupBy(month.alias("invoice_month"), tag_tenant().alias("tenant"))
            .agg(amount(~late).alias("current"), amount(late).alias("adjustment")))


def issue_invoices(usage: DataFrame, prices: DataFrame, ledger: str, as_of: dt.date) -> DataFrame:
    """Issue the invoices of all months that ended before ``as_of`` and return these,
    earlier ones, and provisional ones of later months: invoice_month, tenant,
    current_usd, adjustment_usd, total_usd.

    Issued invoices are rows of the table at ``ledger``, which is created if
    missing and then only appended to.  If an issued month would come out
    differently today, because rows turned up with an old date of arrival or a
    price was corrected, the difference is an adjustment of the next month to be
    issued.  All invoices together so always equal the cost of all usage.
    """
    spark = usage.sparkSession
    lines = materialize(invoice_lines(usage, prices, as_of))
    issued = spark.read.schema(lines.schema).parquet(ledger) if path_exists(spark, ledger) else lines.where("false")
    last = issued.agg(F.max("invoice_month")).first()[0]
    due = lines
    if last is not None:
        old = F.col("invoice_month") <= date_lit(last)
        total = lambda rows, sign: rows.select("tenant", (sign * (F.col("current") + F.col("adjustment"))).cast(COST).alias("adjustment"))
        missing = total(lines.where(old), F.lit(1)).unionByName(total(issued, F.lit(-1))).groupBy("tenant").agg(F.sum("adjustment").cast(COST).alias("adjustment"))
        missing = missing.where("adjustment <> 0").select(F.add_months(date_lit(last), 1).alias("invoice_month"), "tenant", F.lit(0).cast(COST).alias("current"), "adjustment")
        due = lines.where(~old).unionByName(missing).groupBy("invoice_month", "tenant").agg(*[F.sum(c).cast(COST).alias(c) for c in AMOUNTS])
    due = materialize(due)
    closed = F.col("invoice_month") < date_lit(as_of.replace(day=1))
    if due.where(closed).limit(1).count():
        due.where(closed).write.mode("append").parquet(ledger)
    both = issued.unionByName(due)
    return both.select("invoice_month", "tenant", *[F.col(c).cast("double").alias(f"{c}_usd") for c in AMOUNTS],
                       (F.col("current") + F.col("adjustment")).cast("double").alias("total_usd"))


def tenant_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices of all months, issued into a new ledger."""
    t = load_tables(spark, tables_dir)
    return issue_invoices(t.usage, t.prices, scratch_path(spark, "invoices"), DEFAULT_WINDOW.as_of)
