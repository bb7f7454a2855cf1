"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from meterline.session import scratch_path


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later branches reuse the result, and an executor lost afterwards costs no
    recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled_join(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input.

    Neither is broadcast, however small Spark takes it to be: a broadcast gathers
    the table in the driver's memory, where those of earlier steps still lie.
    """
    return left.join(right.hint("merge"), on, how)
