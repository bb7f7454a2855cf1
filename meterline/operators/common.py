"""Small plan helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import in_date_range, ts_in_date_range
from meterline.session import scratch_path

UNIQUE_KEY = "meterline.unique_key"
# Partition columns of stored tables that hold a timestamp's date.
DAY_OF = {"start_time": "start_date"}


def on_dates(df: DataFrame, ts: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose timestamp ``ts`` lies on a date from ``start`` to ``end``.

    Where the table is partitioned by that date, other partitions are not opened."""
    df = df.where(ts_in_date_range(ts, start, end))
    day = DAY_OF.get(ts)
    return df.where(in_date_range(day, start, end)) if day in df.columns else df


def mark_unique(df: DataFrame, key: str) -> DataFrame:
    """Record in the schema that ``key`` holds each value once.  The mark is
    column metadata, so it survives selects, filters and a Parquet round
    trip; tables written by the ingestion jobs carry it."""
    meta = dict(df.schema[key].metadata)
    meta[UNIQUE_KEY] = True
    return df.withMetadata(key, meta)


def is_marked_unique(df: DataFrame, key: str) -> bool:
    return key in df.columns and bool(df.schema[key].metadata.get(UNIQUE_KEY))


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, for tables whose rows sharing a key are exact
    copies (redeliveries).

    Because the copies are identical, a full-row distinct gives the same
    result as one row per key, and it runs as a hash aggregate with map-side
    combine; keeping the first row per key would need a sort-based aggregate.
    Map columns cannot be grouped on, so they travel as entry arrays and are
    rebuilt afterwards.  Callers select the needed columns first so the
    shuffle carries only them.  Input whose key is marked unique (see
    ``mark_unique``) is returned as it is.
    """
    if len(keys) == 1 and is_marked_unique(df, keys[0]):
        # Already one row per key (a cleaned table): no shuffle needed.
        return df
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.distinct()
    flat = df.select(*[F.map_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])
    return flat.distinct().select(
        *[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: it is written as a Parquet
    table in a fresh folder of the cluster's shared checkpoint location and
    read back, so later branches reuse the result instead of rescanning the
    facts (one pass, unlike a reliable RDD checkpoint, which computes its
    input a second time to write it).  Meant for aggregated results."""
    path = scratch_path(df.sparkSession, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
