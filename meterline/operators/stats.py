"""Distributed statistics: exact percentiles, peaks of overlapping intervals, daily spines and runs of hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import date_lit
from meterline.operators.common import materialize


def value_histogram(df: DataFrame, group: str, value: str, sums: dict[str, Column] | None = None) -> DataFrame:
    """Rows per (group, value) as ``_c``, with further ``sums``, written once in
    order of both.

    A group shrinks to its distinct values and is spread over range partitions
    (``_pid``), so one busy group cannot pin a task.  Percentiles and totals of
    the group can both be read from it."""
    counted = df.groupBy(group, value).agg(F.count("*").alias("_c"), *[F.sum(c).alias(n) for n, c in (sums or {}).items()])
    return materialize(counted.orderBy(group, value).withColumn("_pid", F.spark_partition_id()))


def histogram_percentiles(histogram: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation (position ``q * (n - 1)``)
    of ``value`` per ``group``, nulls ignored, from a ``value_histogram``.

    Each partition's running count per group is shifted by the counts the same
    group has in earlier partitions (one small row per partition and group).  The
    value at a 0-based rank r is the smallest value whose running count exceeds
    r, found by a min aggregate with map-side combine.
    """
    ordered = histogram.where(F.col(value).isNotNull()).select(group, value, "_c", "_pid")
    per_part = ordered.groupBy("_pid", group).agg(F.sum("_c").alias("_pc"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = (per_part.withColumn("_off", F.coalesce(F.sum("_pc").over(earlier), F.lit(0)))
                .withColumn("_n", F.sum("_pc").over(Window.partitionBy(group))))
    within = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ordered.join(per_part.select("_pid", group, "_off", "_n"), ["_pid", group])
              .withColumn("_cum", F.col("_off") + F.sum("_c").over(within)))
    aggs = [F.first("_n").alias("_n")]
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        aggs.append(F.min(F.when(F.col("_cum") > F.floor(pos), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > F.ceil(pos), F.col(value))).alias(f"_{name}_hi"))
    out = ranked.groupBy(group).agg(*aggs)
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        out = out.withColumn(name, lo + (pos - F.floor(pos)) * (hi - lo))
    return out.select(group, *quantiles.keys())


def exact_percentiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` per ``group``, nulls ignored."""
    return histogram_percentiles(value_histogram(df, group, value), group, value, quantiles)


def peak_concurrency(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Most intervals open at one moment, per group and day: day, peak, peak_at (the
    first such moment), touching (intervals open at any time of the day).

    An interval is open from its start up to, but not including, its end.  The
    interval's start, end and each midnight that it spans become points, which are
    added up by moment.  A running sum over the points of an hour starts from the
    net change of all earlier hours, so no task holds more than one hour of a group.
    """
    s, e = F.col(start), F.col(end)
    days = F.sequence(F.to_date(s), F.to_date(e - F.expr("INTERVAL 0.000001 SECOND")))
    point = lambda at, change, touching: F.struct(at.alias("at"), change.cast("long").alias("change"), F.lit(touching).cast("long").alias("touching"))
    opened = F.transform(days, lambda d: point(F.greatest(s, d.cast("timestamp")), (d == F.to_date(s)).cast("int"), 1))
    points = intervals.where(e > s).select(group, F.explode(F.concat(opened, F.array(point(e, F.lit(-1), 0)))).alias("p"))
    points = materialize(points.groupBy(group, F.col("p.at").alias("at"))
                         .agg(F.sum("p.change").alias("change"), F.sum("p.touching").alias("touching"))
                         .withColumn("hour", F.date_trunc("hour", "at")))
    earlier = Window.partitionBy(group).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy(group, "hour").agg(F.sum("change").alias("net")).select(
        group, "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy(group, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = points.withColumn("level", F.sum("change").over(so_far)).join(hours, [group, "hour"])
    highest = F.max(F.struct((F.col("before") + F.col("level")).alias("peak"), (-F.unix_micros("at")).alias("at")))
    return (levels.groupBy(group, F.to_date("at").alias("day")).agg(highest.alias("top"), F.sum("touching").alias("touching")).where("touching > 0")
            .select(group, "day", F.col("top.peak").alias("peak"), F.timestamp_micros(-F.col("top.at")).alias("peak_at"), "touching"))


def daily_spine(daily: DataFrame, start: dt.date, end: dt.date, date_col: str = "usage_date",
                value: str = "daily_cost", keys: list[str] | None = None) -> DataFrame:
    """One row per calendar day of [start, end] (per key, when ``keys`` name
    series columns), with ``value`` 0 on days the input lacks.  The days come
    from a generator over the distinct keys, not from a join with a
    driver-side list."""
    days = F.explode(F.sequence(date_lit(start), date_lit(end))).alias(date_col)
    if keys:
        spine = daily.select(*keys).distinct().select(*keys, days)
    else:
        spine = daily.sparkSession.range(1).select(days)
    return (spine.join(daily, (keys or []) + [date_col], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0.0))))


def hour_runs(hours: DataFrame, key: str, hour: str) -> DataFrame:
    """Label maximal runs of consecutive hours per key: rows get ``run_start``.

    A new run starts where the previous hour of the key is not exactly one
    hour earlier.  The window is partitioned by key and holds at most one
    row per billed hour of that key.
    """
    w = Window.partitionBy(key).orderBy(hour)
    prev = F.lag(hour).over(w)
    starts = F.when(prev.isNull() | (F.col(hour) != prev + F.expr("INTERVAL 1 HOUR")), F.col(hour))
    filled = F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return hours.withColumn("_start", starts).withColumn("run_start", filled).drop("_start")
