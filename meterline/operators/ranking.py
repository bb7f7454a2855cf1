"""Ranking operators: top-N with an "other" bucket, global ranks, min-max bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.common import materialize

# Above this many requested groups the top-N is taken by a distributed
# global ranking instead of a single-task ordered take.
TAKE_ORDERED_LIMIT = 100_000


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number over the whole DataFrame in ``order``.

    Rows are range-partitioned and sorted, numbered within each partition,
    and shifted by the row counts of the partitions before it (one small
    row per partition).  The sorted, numbered rows are checkpointed first so
    every later use sees the same numbering.  No task ever holds more than
    its own range.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_mid", "_offset", "_first"))


def parse_top_n(top_n) -> int | None:
    """``all`` (any case) means no limit (None); an integer is the limit; any
    other value keeps nothing (0)."""
    if isinstance(top_n, str):
        if top_n.strip().lower() == "all":
            return None
        try:
            return int(top_n.strip())
        except ValueError:
            return 0
    return int(top_n)


def rank_groups(df: DataFrame, key: str, measure: str, top_n) -> DataFrame:
    """(key, cost_rank) for the ``top_n`` groups by summed ``measure``
    (descending, ties by key).  Groups are summed with map-side combine; a
    small N is an ordered take, a large or unlimited N a distributed rank."""
    totals = df.groupBy(key).agg(F.sum(measure).alias("_total"))
    order = [F.desc("_total"), F.asc(key)]
    n = parse_top_n(top_n)
    if n is not None and n <= 0:
        return totals.select(key, F.lit(None).cast("int").alias("cost_rank")).limit(0)
    if n is not None and n <= TAKE_ORDERED_LIMIT:
        # At most TAKE_ORDERED_LIMIT rows reach the numbering window.
        top = totals.orderBy(*order).limit(n)
        ranked = top.withColumn("cost_rank", F.row_number().over(Window.orderBy(*order)))
        return ranked.select(key, F.col("cost_rank").cast("int"))
    ranked = global_row_number(totals, order, "cost_rank")
    if n is not None:
        ranked = ranked.where(F.col("cost_rank") <= n)
    return ranked.select(key, "cost_rank")


def top_n_with_other(per_period: DataFrame, key: str, measure: str, n: int, other: str) -> DataFrame:
    """Rename every ``key`` outside the ``n`` largest by total ``measure`` to
    ``other``; totals are unchanged."""
    top = (per_period.groupBy(key).agg(F.sum(measure).alias("_total"))
           .orderBy(F.desc("_total"), F.asc(key)).limit(int(n))
           .select(key, F.lit(True).alias("_keep")))
    return (per_period.join(top, key, "left")
            .withColumn(key, F.when(F.col("_keep"), F.col(key)).otherwise(F.lit(other)))
            .drop("_keep"))


def min_max_bounds(df: DataFrame, *measures: str) -> list[tuple]:
    """Global (min, max) of each measure: one distributed aggregate whose
    partial results combine map-side; only the scalars reach the driver."""
    aggs = []
    for m in measures:
        aggs += [F.min(m), F.max(m)]
    row = df.agg(*aggs).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(len(measures))]


def scaled_pct(value: Column, lo, hi) -> Column:
    """``(x - min) / (max - min) * 100`` to 2 decimals; null when min = max."""
    if lo is None or hi is None or lo == hi:
        return F.lit(None).cast("double")
    return F.round((value - F.lit(lo)) / F.lit(hi - lo) * F.lit(100.0), 2)


def data_bar(value: Column, width: Column, colour: str) -> Column:
    """An inline HTML bar of ``width`` percent with the value to 2 decimals;
    ``--`` when either is null."""
    html = F.concat(
        F.lit('<div style="display:flex;align-items:center;gap:4px">'
              '<div style="height:10px;background:'), F.lit(colour), F.lit(";width:"),
        width.cast("string"), F.lit('%"></div><span>'), F.format_number(value, 2),
        F.lit("</span></div>"))
    return F.coalesce(html, F.lit("--"))
