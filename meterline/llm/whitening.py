"""Whitening of embeddings: decorrelated components of unit variance.

The covariance comes from exact integers.  Each task takes its rows in blocks,
shifts every dimension so that its least value is 0, and packs each bit plane of
each dimension across the rows into 64-bit words.  The number of rows in which
two planes are both set is the popcount of their AND; weighted by the planes'
powers of two, these counts add up to the exact cross-products.  They are
centred as integers, and only then become the floating-point matrix whose
eigenvectors are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.vectors import is_usable, matrix, scaled

SCALE = 64
# Larger whole numbers count as this, which keeps cross-products of 10^13 rows within 38 digits.
_MOST = 1 << 40
ROW_BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned.  The components lie in the columns of ``vectors``."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of the products of each two columns, the first of
    which is a column of ones, as Python integers."""
    shift = rows.min(axis=0)
    shifted = np.column_stack((np.ones(len(rows), dtype=np.int64), rows - shift))
    shift = np.concatenate(([0], shift)).astype(object)
    bits, width = max(1, int(shifted.max()).bit_length()), shifted.shape[1]
    planes = np.zeros((bits, width, -(-len(rows) // 64) * 8), dtype=np.uint8)
    for b in range(bits):
        packed = np.packbits((shifted >> b & 1).astype(np.uint8), axis=0)
        planes[b, :, : len(packed)] = packed.T
    words = planes.reshape(bits * width, -1).view(np.uint64)
    both = np.zeros((len(words), len(words)), dtype=np.int64)
    for i, plane in enumerate(words):
        both[i, i:] = np.bitwise_count(words[i:] & plane).sum(axis=1, dtype=np.int64)
    both = np.triu(both, 1).T + both
    kind = np.int64 if 2 * bits + len(rows).bit_length() < 63 else object
    total = np.zeros((width, width), dtype=kind)
    for a in range(bits):
        for b in range(bits):
            total += both[a * width : (a + 1) * width, b * width : (b + 1) * width].astype(kind) * (1 << a + b)
    total = total.astype(object)
    # Back from shifted values to the values themselves.
    return total + np.outer(shift, total[0]) + np.outer(total[0], shift) + len(rows) * np.outer(shift, shift)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
    column = batch.column("vector")
    width = int(np.diff(column.offsets.to_numpy()).max(initial=0))
    for first in range(0, len(batch), ROW_BLOCK):
        yield slice(first, first + ROW_BLOCK), np.clip(matrix(column.slice(first, ROW_BLOCK), width), -_MOST, _MOST)


def fit_whitening(embeddings: DataFrame, components: int = 32) -> Whitening | None:
    """Learn the ``components`` directions of greatest variance from all usable rows.

    Components count as whole numbers, ``floor(64 * x)``, at most 2^40 in size;
    shorter vectors are filled up with zeros, and rows that repeat count each
    time.  Without usable rows there is no result.  The driver receives one number
    for each pair of dimensions.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), dtype=object)
        for batch in batches:
            for _, rows in _blocks(batch):
                found = cross_products(rows)
                if len(found) > len(total):
                    total, found = found, total
                total[: len(found), : len(found)] += found
        i, j = np.triu_indices(len(total))
        products = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), products], ["i", "j", "product"])

    vectors = embeddings.where(is_usable()).select(scaled(SCALE).alias("vector"))
    cells = vectors.mapInArrow(scatter, "i int, j int, product decimal(38,0)").groupBy("i", "j").agg(F.sum("product").alias("product")).collect()
    total = np.zeros((max((c.j for c in cells), default=0) + 1,) * 2, dtype=object)
    for c in cells:
        total[c.i, c.j] = total[c.j, c.i] = int(c["product"])
    n, sums = total[0, 0], total[0, 1:]
    if not n:
        return None
    covariance = ((n * total[1:, 1:] - np.outer(sums, sums)) / n**2).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    keep = np.argsort(-variances, kind="stable")[:components]
    variances, directions = variances[keep], directions[:, keep]
    trace = float(np.trace(covariance))
    # What is left by rounding is no variance.
    variances = np.where(variances > max(trace, 0.0) * len(covariance) * np.finfo(float).eps, variances, 0.0)
    white = directions[:, variances > 0] / np.sqrt(variances[variances > 0])
    error = np.abs(white.T @ covariance @ white - np.eye(white.shape[1])).max(initial=0.0)
    return Whitening(n, [int(s) for s in sums], directions, variances, variances / (trace or 1.0), float(error))


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` and ``deviation`` of each usable row.

    ``whitened`` holds the row's coordinate on each component over that component's
    standard deviation, or null where nothing varies.  ``deviation`` is the exact
    sum over dimensions of ``(n * x - sum of x)^2``, null beyond 38 digits.
    Dimensions that the model doesn't know are left out.
    """
    n, width = model.n, len(model.sums)
    whole = [s // n for s in model.sums]
    rest = [s - n * w for s, w in zip(model.sums, whole, strict=True)]
    square = sum(r * r for r in rest)
    varies = model.variances > 0
    project = model.vectors / np.sqrt(np.where(varies, model.variances, 1.0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _blocks(batch):
                rows = np.zeros((len(found), width), dtype=np.int64)
                rows[:, : found.shape[1]] = found[:, :width]
                rows -= np.array(whole, dtype=np.int64)
                white = (rows - np.array([r / n for r in rest])) @ project
                absent = np.broadcast_to(~varies, white.shape).ravel()
                size = int(np.abs(rows).max(initial=0))
                exact = rows.astype(np.int64 if size * max(size, n) * width < 1 << 62 else object)
                squares, products = (exact * exact).sum(axis=1), (exact * np.array(rest, dtype=exact.dtype)).sum(axis=1)
                deviation = [n * (n * int(a) - 2 * int(b)) + square for a, b in zip(squares, products, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id")[part],
                    pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel(), mask=absent)),
                    pa.array([Decimal(d) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
                ], ["vec_id", "whitened", "deviation"])

    rows = embeddings.where(is_usable()).select("vec_id", scaled(SCALE).alias("vector"))
    return rows.mapInArrow(apply, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0)")


def whitening_report(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """One row for each usable row of ``embeddings`` and component: vec_id, component
    (from 1), n, deviation, whitened, explained, identity_error, exact_deviation.

    ``explained`` is the component's share of all variance, ``identity_error`` the
    largest difference between the covariance of the whitened rows and the identity.
    ``deviation`` is null where it doesn't fit in 64 bits; ``exact_deviation`` isn't.
    """
    model = fit_whitening(embeddings, components)
    if model is None:
        model = Whitening(1, [0], np.ones((1, 1)), np.zeros(1), np.zeros(1), 0.0)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return whiten(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened")).select(
        "vec_id", (F.col("component") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("component")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        F.col("deviation").alias("exact_deviation"))


def whitening_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` on their 32 components of greatest variance."""
    return whitening_report(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
