"""Structured Streaming jobs over arriving usage and query-history files.

- ``priced_usage_stream``: each new usage record priced once, however late
  or often it is redelivered, appended to a file sink (exactly once through
  the sink's commit log and the query checkpoint).
- ``warehouse_hour_cost_stream``: running cost pools per warehouse-hour;
  late records update their hour.  Each micro-batch's changed pools go to a
  change log keyed by batch id, so a replayed batch overwrites itself.
- ``QueryCostAllocator``: keeps per-statement cost current as usage and
  statements stream in, recomputing the whole days a micro-batch touches.

De-duplication across the stream keeps every record id seen in the state
store; run with the RocksDB provider (set by the job settings) so that state
lives on local disk and in the checkpoint, not on the JVM heap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.columns import ts_in_date_range
from meterline.operators.allocation import sql_warehouse_usage
from meterline.operators.common import mark_unique
from meterline.operators.pricing import DBUS, normalize_prices, price_usage
from meterline.plans.reports import cost_per_query
from meterline.sources.schemas import BILLING_USAGE, QUERY_HISTORY
from meterline.sources.table_store import overwrite_partitions, path_exists
from meterline.window import DEFAULT_WINDOW, ReportWindow

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# A micro-batch adds its changes to the checkpoint instead of the files that hold
# them, and no key is looked up once more only to keep the number of rows.
ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)
    for key, value in ROCKSDB_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_usage_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Usage files landing in ``source_dir`` as a stream, with the declared schema."""
    return (spark.readStream.schema(BILLING_USAGE)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))


def read_history_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Query-history files landing in ``source_dir`` as a stream."""
    return (spark.readStream.schema(QUERY_HISTORY)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))


PRICED_STREAM_COLUMNS = ["usage_record_id", "usage_date", "sku_name", "usage_unit", "usage_quantity",
                         "price_start_time", "unit_price", "cost_usd", "is_priced"]


def priced_usage_stream(usage: DataFrame, prices: DataFrame,
                        window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Price a usage stream against the static USD price list.

    Redelivered records (same id) are dropped however late they
    come: the state store keeps every id; the price list is broadcast into a stream-static left
    join, so a record ending on a price change yields one row per matching
    interval and an unpriced record one row with ``is_priced`` false."""
    u = (usage.select("usage_record_id", "usage_date", "sku_name", "usage_unit",
                                  "usage_quantity", "usage_end_time")
         .dropDuplicates(["usage_record_id"]))
    p = price_usage(u, normalize_prices(prices, window.as_of))
    unit_price = F.when(F.col("is_priced"), F.coalesce(F.col("unit_px"), F.lit(0).cast("decimal(38,18)")))
    return (p.withColumn("unit_price", unit_price.cast("decimal(38,18)"))
            .withColumn("cost_usd", F.col("cost").cast("double"))
            .select(*PRICED_STREAM_COLUMNS))


def start_priced_usage(stream: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append priced rows to a Parquet sink; the checkpoint makes a restart
    neither lose nor repeat rows."""
    _use_rocksdb(stream.sparkSession)
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def warehouse_hour_cost_stream(usage: DataFrame, prices: DataFrame,
                               window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Running pools per (warehouse_id, usage_hour) from a usage stream:
    distinct SQL warehouse records, priced, summed per end hour; a late
    record updates its hour."""
    u = (sql_warehouse_usage(usage)
                     .select("usage_record_id", "warehouse_id", "sku_name", "usage_unit", "usage_quantity",
                             "usage_end_time")
         .dropDuplicates(["usage_record_id"]))
    p = price_usage(u, normalize_prices(prices, window.as_of))
    # A tumbling one-hour event-time window: its start is the end hour.  Every
    # hour stays open, as usage may arrive late.
    return (p.groupBy("warehouse_id", F.window("usage_end_time", "1 hour").alias("_w"))
            .agg(F.sum("cost").alias("_cost"), F.sum("usage_quantity").alias("_dbus"))
            .select("warehouse_id", F.col("_w.start").alias("usage_hour"),
                    F.col("_cost").cast("double").alias("hour_cost_usd"),
                    F.col("_dbus").cast(DBUS).alias("hour_dbus")))


def start_warehouse_hour_cost(pools: DataFrame, changelog: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Emit changed pools (update mode) into ``<changelog>/batch_id=<n>``.

    Writing a batch overwrites only its own folder, so a batch replayed after
    a failure replaces its earlier attempt."""
    _use_rocksdb(pools.sparkSession)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{changelog}/batch_id={batch_id}")

    w = (pools.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def latest_pools(spark: SparkSession, changelog: str) -> DataFrame:
    """Current value of every pool: its row from the latest batch that changed it."""
    log = spark.read.parquet(changelog)
    latest = F.max_by(F.struct("hour_cost_usd", "hour_dbus"), "batch_id")
    return (log.groupBy("warehouse_id", "usage_hour").agg(latest.alias("_v"))
            .select("warehouse_id", "usage_hour", "_v.hour_cost_usd", "_v.hour_dbus"))


# What the cost of a statement derives from, besides the ids.
USAGE_COLUMNS = ["workspace_id", "billing_origin_product", "usage_metadata", "sku_name", "usage_unit", "usage_quantity",
                 "usage_start_time", "usage_end_time", "usage_date"]
STATEMENT_COLUMNS = ["compute", "start_time", "total_task_duration_ms", "execution_duration_ms", "executed_by", "query_tags"]


class QueryCostAllocator:
    """Keeps per-statement cost current while usage and statements stream in.

    Both sources feed one streaming query: each is wrapped as a struct in a
    common event row and the two streams are unioned, so one checkpoint
    tracks both and every micro-batch is handled once.  A micro-batch adds
    its rows to stores partitioned by batch and day (usage by ``usage_date``,
    statements by start date) and rewrites nothing there, then recomputes the
    per-statement cost of every day it touches (start days of its statements, end
    days of its usage records) from all rows stored so far, of each id the latest,
    and replaces those day partitions of the cost table.  Every step is idempotent, so a replayed batch leaves the
    same result, and late rows revise the shares of their whole day.
    """

    def __init__(self, spark: SparkSession, prices: DataFrame, base: str,
                 window: ReportWindow = DEFAULT_WINDOW):
        self.spark = spark
        self.prices = prices
        self.window = window
        self.usage_path = f"{base}/usage"
        self.history_path = f"{base}/history"
        self.costs_path = f"{base}/costs"
        self.checkpoint = f"{base}/checkpoint"

    @staticmethod
    def events(usage_stream: DataFrame, history_stream: DataFrame) -> DataFrame:
        """One stream of (usage, statement) event rows, exactly one side set."""
        u_type = usage_stream.schema
        h_type = history_stream.schema
        u = usage_stream.select(F.struct(*usage_stream.columns).alias("usage"),
                                F.lit(None).cast(h_type).alias("statement"))
        h = history_stream.select(F.lit(None).cast(u_type).alias("usage"),
                                  F.struct(*history_stream.columns).alias("statement"))
        return u.unionByName(h)

    def _latest(self, path: str, key: str, columns: list[str], condition: Column) -> DataFrame:
        """Stored rows that meet ``condition``, of each ``key`` the one that arrived last."""
        rows = self.spark.read.parquet(path).where(condition)
        last = rows.groupBy(key).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
        return mark_unique(last.select(key, "_row.*"), key)

    def _recompute(self, days: list[dt.date]) -> None:
        if not days or not (path_exists(self.spark, self.usage_path)
                            and path_exists(self.spark, self.history_path)):
            return
        on_days = lambda ts: ts_in_date_range(ts, min(days), max(days)) & F.to_date(ts).isin(days)
        usage = self._latest(self.usage_path, "usage_record_id", USAGE_COLUMNS,
                             on_days("usage_end_time") & (F.col("billing_origin_product") == "SQL"))
        history = self._latest(self.history_path, "statement_id", STATEMENT_COLUMNS, F.col("start_date").isin(days))
        columns = ["statement_id", "query_start_hour", "tenant_key",
                   "query_attributed_dollars_estimation", "query_attributed_dbus_estimation"]
        rows = (cost_per_query(usage, self.prices, history, self.window, columns=columns)
                .withColumn("query_date", F.to_date("query_start_hour")))
        overwrite_partitions(rows, self.costs_path, "query_date")

    def _add(self, rows: DataFrame, path: str, day: str, ts: str, batch_id: int) -> set[dt.date]:
        """Store a micro-batch's rows in its own folder and return the dates of ``ts``."""
        folder = f"{path}/batch_id={batch_id}"
        rows.write.mode("overwrite").partitionBy(day).parquet(folder)
        dates = self.spark.read.schema(rows.schema).parquet(folder).select(F.to_date(ts)).distinct()
        return {r[0] for r in dates.collect()} - {None}

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        sides = {r[0] for r in batch.select(F.col("usage").isNotNull()).distinct().collect()}
        days: set[dt.date] = set()
        if True in sides:
            usage = batch.where(F.col("usage").isNotNull()).select("usage.*")
            days |= self._add(usage, self.usage_path, "usage_date", "usage_end_time", batch_id)
        if False in sides:
            stmts = batch.where(F.col("statement").isNotNull()).select("statement.*").withColumn("start_date", F.to_date("start_time"))
            days |= self._add(stmts, self.history_path, "start_date", "start_time", batch_id)
        self._recompute(sorted(days))

    def start(self, usage_stream: DataFrame, history_stream: DataFrame,
              available_now: bool = True) -> StreamingQuery:
        w = (self.events(usage_stream, history_stream).writeStream.foreachBatch(self.on_batch)
             .option("checkpointLocation", self.checkpoint))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
        return w.start()

    def run_available(self, usage_stream: DataFrame, history_stream: DataFrame) -> DataFrame:
        """Process everything that has arrived on both sources, then return
        the cost table."""
        self.start(usage_stream, history_stream).awaitTermination()
        return self.spark.read.parquet(self.costs_path).drop("query_date")
