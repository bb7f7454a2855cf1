"""Exact top-k search by inner product in three phases with a uniform threshold.

A vector's components are split into lists, and a score is the sum of the
lists' partial scores.

1. Every task takes the highest partial scores of each list, completes them,
   and hands in its best totals.  The k-th best total of all is a safe cutoff.
2. The cutoffs are sent out.  A vector whose total reaches the cutoff must
   reach an equal share of it in some list; only such entries are collected.
3. Their scores are completed exactly, and the k highest stay.

Queries are taken in groups of bounded size, which are sent to the tasks; each
group reads all vectors twice, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.store import materialize

SCALE = 256
LISTS = 2
# Queries sent out together; with 1,000 components they take 32 MB.
QUERY_GROUP = 4096
# Vectors that are scored against a query group at once.
BLOCK = 2048


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; in floating point where that is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return np.rint(a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            yield part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width)


def _record(queries: np.ndarray, vectors: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(queries), pa.array(vectors), pa.array(scores)], ["query_id", "vec_id", "score"])


def _search(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    context, width = vectors.sparkSession.sparkContext, queries.shape[1]
    lists = np.array_split(np.arange(width), min(LISTS, width))
    sent = context.broadcast((query_ids, queries))
    kind = "query_id bigint, vec_id bigint, score bigint"

    def best_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, own = sent.value
        best, owner = np.zeros((len(ids), 0), dtype=np.int64), np.zeros((len(ids), 0), dtype=np.int64)
        for vec_ids, block in _blocks(batches, width):
            partial = [_products(own[:, part], block[:, part]) for part in lists]
            heads = np.concatenate([np.argpartition(-p, min(k, p.shape[1] - 1), axis=1)[:, : k + 1] for p in partial], axis=1)
            heads.sort(axis=1)
            totals = np.take_along_axis(sum(partial), heads, axis=1)
            taken = vec_ids[heads]
            usable = taken != ids[:, None]
            usable[:, 1:] &= heads[:, 1:] != heads[:, :-1]
            totals[~usable] = np.iinfo(np.int64).min
            best, owner = np.concatenate((best, totals), axis=1), np.concatenate((owner, taken), axis=1)
            keep = np.argsort(-best.astype(np.float64), axis=1, kind="stable")[:, :k]
            best, owner = np.take_along_axis(best, keep, axis=1), np.take_along_axis(owner, keep, axis=1)
        some = best > np.iinfo(np.int64).min
        yield _record(np.repeat(ids, some.sum(axis=1)), owner[some], best[some])

    highest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = (vectors.mapInArrow(best_totals, kind).withColumn("rank", F.row_number().over(highest))
             .where(F.col("rank") == k).select("query_id", "score").toPandas())
    # Without k others there is no cutoff; half the least integer can still be negated.
    cutoffs = np.full(len(query_ids), np.iinfo(np.int64).min // 2)
    cutoffs[np.searchsorted(query_ids, found["query_id"].to_numpy())] = found["score"].to_numpy()
    cut = context.broadcast(cutoffs)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, own = sent.value
        share = -(-cut.value // len(lists))
        for vec_ids, block in _blocks(batches, width):
            partial = [_products(own[:, part], block[:, part]) for part in lists]
            reaching = reduce(np.logical_or, [p >= share[:, None] for p in partial])
            q, v = np.nonzero(reaching & (vec_ids != ids[:, None]))
            score = sum(p[q, v] for p in partial)
            full = score >= cut.value[q]
            yield _record(ids[q[full]], vec_ids[v[full]], score[full])

    return vectors.mapInArrow(entries, kind).withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= k)


def top_inner_products(embeddings: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, the ``k`` others
    with the highest inner product: query_id, rank, vec_id, score.

    Components count as whole numbers, ``floor(256 * x)``, so scores are exact;
    ties go to the smaller vec_id.  A row takes no part if its id or vector is
    null or a component is null, infinite or not a number.  Rows that repeat
    count once, a query never finds its own id, and shorter vectors are filled
    up with zeros.
    """
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(double(x)) < double('inf'))"
    vectors = materialize(
        embeddings.where(usable).select("vec_id", F.expr(f"transform(embedding, x -> floor({SCALE} * double(x)))").alias("vector")).distinct(), "vectors")
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1)
    queries = vectors.where(F.col("vec_id") % every == 0)
    groups = max(1, -(-queries.count() // (QUERY_GROUP // 2)))
    results = []
    for group in range(groups):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).dropDuplicates(["vec_id"]).orderBy("vec_id").toArrow().combine_chunks()
        ids = own.column("vec_id").to_numpy()
        column = own.column("vector").combine_chunks()
        if len(ids):
            results.append(_search(vectors, ids, _matrix(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column, width), k))
    empty = vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score"), F.lit(0).alias("rank")).where("false")
    return reduce(DataFrame.unionByName, results, empty).select("query_id", "rank", "vec_id", "score")


def top_inner_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings``."""
    return top_inner_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
