"""Ingestion of raw billing and query-history exports into clean tables.

The statement table keeps every history column (plus ``warehouse_id`` and
the ``start_date`` partition) so reports can run on it directly; the
ingestion job returns the columns its callers need.

Each load reads the raw files with the declared schema (a file with other
column types fails instead of being coerced), sends invalid rows to a
quarantine with a reason, keeps one row per record id (redeliveries are
exact copies) and merges the rest into a day-partitioned table keyed by the
record id.

A ledger beside the table names the files that it holds and the days that they
touched.  A later load reads only files that the ledger lacks and rewrites only
their days.  The ledger is written last, so a load that fails is repeated, and
merging the same rows again changes nothing.

Tables derived from an ingested one keep a ledger of what they took over.  The
difference names the days that they still have to recompute, also when an
earlier run ended in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.common import distinct_by, mark_unique, materialize
from meterline.sources import table_store
from meterline.sources.schemas import BILLING_USAGE, QUERY_HISTORY
from meterline.sources.table_store import merge_by_key
from meterline.sources.tables import check_schema

USAGE_REQUIRED = ["usage_record_id", "sku_name", "usage_unit", "usage_quantity",
                  "usage_start_time", "usage_end_time", "usage_date"]
HISTORY_REQUIRED = ["statement_id", "start_time", "execution_status"]

HISTORY_COLUMNS = [
    "statement_id", "workspace_id", "warehouse_id", "executed_by", "execution_status",
    "start_time", "end_time", "total_duration_ms", "execution_duration_ms",
    "total_task_duration_ms", "waiting_at_capacity_duration_ms", "query_tags",
]


def _reason(required: list[str], start: str, end: str):
    reason = None
    for c in required:
        cond = F.col(c).isNull()
        label = F.lit(f"null {c}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return reason.when(F.col(end) < F.col(start), F.lit(f"{end} before {start}"))


def split_valid(df: DataFrame, required: list[str], start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", _reason(required, start, end))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def new_files(spark: SparkSession, source: str, target: str) -> list[str]:
    """Files at ``source`` that the table at ``target`` was not loaded from yet.

    A file is known by its path: exports add files and never rewrite one."""
    files = [unquote(f) for f in spark.read.schema("_ string").parquet(source).inputFiles()]
    if not table_store.path_exists(spark, _ledger(target)):
        return files
    listed = spark.createDataFrame([(f,) for f in files], "path string")
    return sorted(r.path for r in listed.join(spark.read.parquet(_ledger(target)), "path", "left_anti").collect())


def _ledger(target: str) -> str:
    return f"{target.rstrip('/')}.files"


def _load(spark: SparkSession, source: str, target: str, merge: Callable[[DataFrame], list[dt.date]]) -> list[dt.date]:
    """Merge the new files' rows and enter the files in the ledger.

    The files' schemas are merged, which Spark does in parallel and which fails if
    a column has another type in some file."""
    files = new_files(spark, source, target)
    if not files:
        return []
    reader = spark.read.option("mergeSchema", "true")
    if files != [source] and not files[0].endswith("/" + source.rstrip("/").rsplit("/", 1)[-1]):
        reader = reader.option("basePath", source)  # keeps columns that stand in folder names
    days = merge(reader.parquet(*files))
    spark.createDataFrame([(f, days) for f in files], "path string, days array<date>").coalesce(1).write.mode("append").parquet(_ledger(target))
    return days


class Pending:
    """Days of the ingested table at ``target`` that the table ``derived`` has not taken over."""

    def __init__(self, spark: SparkSession, target: str, derived: str):
        self.ledger = f"{derived.rstrip('/')}.from-{target.rstrip('/').rsplit('/', 1)[-1]}"
        new = spark.read.parquet(_ledger(target))
        if table_store.path_exists(spark, self.ledger):
            new = new.join(spark.read.parquet(self.ledger), "path", "left_anti")
        # Fixed now: files that are loaded while the derived table is recomputed stay pending.
        self.files = materialize(new)
        self.days = sorted(r[0] for r in self.files.select(F.explode("days")).distinct().collect())

    def settle(self) -> None:
        """Enter the files in the derived table's ledger, once it is up to date."""
        if self.days:
            self.files.select("path").coalesce(1).write.mode("append").parquet(self.ledger)


def load_usage(spark: SparkSession, source: str, target: str, quarantine: str) -> list[dt.date]:
    """Load new usage files at ``source`` into the table at ``target`` and return
    the usage dates that they touch."""
    def merge(rows: DataFrame) -> list[dt.date]:
        raw = check_schema(rows, BILLING_USAGE, "billing_usage")
        valid, invalid = split_valid(raw, USAGE_REQUIRED, "usage_start_time", "usage_end_time")
        table_store.quarantine(invalid, quarantine)
        dealt = table_store.deal_by_day(valid, "usage_record_id", "usage_date")
        unique = mark_unique(distinct_by(dealt, "usage_record_id").drop("_part"), "usage_record_id")
        return merge_by_key(spark, unique, target, "usage_record_id", "usage_date", dealt=True)

    return _load(spark, source, target, merge)


def load_statements(spark: SparkSession, source: str, target: str, quarantine: str) -> list[dt.date]:
    """Load new query-history files at ``source`` into the table at ``target`` and
    return the start dates that they touch."""
    def merge(rows: DataFrame) -> list[dt.date]:
        raw = check_schema(rows, QUERY_HISTORY, "query_history")
        valid, invalid = split_valid(raw, HISTORY_REQUIRED, "start_time", "end_time")
        table_store.quarantine(invalid, quarantine)
        dealt = table_store.deal_by_day(valid.withColumn("start_date", F.to_date("start_time")), "statement_id", "start_date")
        unique = (mark_unique(distinct_by(dealt, "statement_id").drop("_part"), "statement_id")
                  .withColumn("warehouse_id", F.col("compute.warehouse_id")))
        return merge_by_key(spark, unique, target, "statement_id", "start_date", dealt=True)

    return _load(spark, source, target, merge)


def ingest_billing_usage(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load new raw usage files at ``source`` into the usage table at ``target``,
    partitioned by ``usage_date``.  Negative quantities, retractions and
    untagged rows are valid and kept unchanged.  Returns the table."""
    load_usage(spark, source, target, quarantine)
    return spark.read.parquet(target).select(*[f.name for f in BILLING_USAGE.fields])


def ingest_query_history(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load new raw query history at ``source`` into the statement table at
    ``target``, partitioned by start date, with ``warehouse_id`` lifted out of
    ``compute``.  Late deliveries are valid.  Returns the table."""
    load_statements(spark, source, target, quarantine)
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)


def clean_statements(spark: SparkSession, target: str) -> DataFrame:
    """The ingested statement table with every history column, in the raw
    layout the reports read (its key is marked unique), and its partition column
    ``start_date``, by which readers skip days."""
    table = spark.read.parquet(target)
    return table.select(*check_schema(table, QUERY_HISTORY, "query_history").columns, "start_date")


def clean_usage(spark: SparkSession, target: str) -> DataFrame:
    """The ingested usage table (its key is marked unique)."""
    return check_schema(spark.read.parquet(target), BILLING_USAGE, "billing_usage")
