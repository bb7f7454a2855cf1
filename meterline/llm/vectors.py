"""Embedding vectors as whole numbers, and pairing many of them with many others in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of either side that meet in one group.
MOST_VECTORS, MOST_ANCHORS = 1 << 18, 1 << 14
# Groups for each core, so that tasks of unequal length even out.
GROUPS_PER_CORE = 4


def is_usable() -> Column:
    """True for rows whose ``embedding`` is there and has only finite components."""
    return F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(double(x)) < double('inf'))")


def scaled(scale: int) -> Column:
    """``embedding`` with each component x as the whole number ``floor(scale * x)``."""
    return F.expr(f"transform(embedding, x -> floor({scale} * double(x)))")


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a column of integer lists, filled up with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def meet(vectors: DataFrame, anchors: DataFrame, sizes: tuple[int, int], match: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``match(some vectors, some anchors)`` for groups in which every vector
    meets every anchor exactly once.

    Both sides have a column ``vec_id``; ``sizes`` are their row counts.  Each side
    is dealt into parts, and each part is sent to all parts of the other side,
    so no group outgrows a task however large either side is.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    across = max(1, -(-sizes[1] // MOST_ANCHORS))
    down = max(-(-sizes[0] // MOST_VECTORS), -(-GROUPS_PER_CORE * cores // across))
    groups = min(down * across, 100_000)

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .repartition(groups, "down", "across").groupBy("down", "across"))

    return dealt(vectors, "down", down, "across", across).cogroup(dealt(anchors, "across", across, "down", down)).applyInArrow(match, schema)
