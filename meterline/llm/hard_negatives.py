"""Hard negatives for contrastive training, by exact table-driven scoring.

An anchor's positives are its best matches under its own label.  Its hard
negatives score well too, but under another label, and not so well that they may
be unlabelled positives.

Scores are inner products of whole numbers by the method of the Four Russians.
The components of an anchor are taken eight at a time, and the sums of all 256
subsets of the eight are written to a table.  A candidate is stored as bit
planes: one byte of a plane holds one bit of eight components and is the number
of the subset that they pick.  One lookup so replaces eight products, and the
planes' sums are shifted and added into the full score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.store import materialize
from meterline.llm.vectors import is_usable, matrix, meet, scaled

SCALE = 256
# Anchors whose tables are held at once, and candidates scored against them at once.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 128, 4096

_LEAST = np.iinfo(np.int64).min


def bit_planes(rows: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of shape (rows, bits, groups of eight columns); the last plane is the sign's."""
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))
    planes = [np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(bits)]
    return np.stack(planes, axis=1)


def subset_sums(anchors: np.ndarray, bits: int) -> np.ndarray:
    """Tables of shape (groups of eight columns, 256, anchors).

    They are 32 bits wide if no score of numbers with that many bits needs more.
    """
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = anchors.shape[1] // 8
    small = anchors.shape[1] << 2 * (bits - 1) < 1 << 31
    tables = np.zeros((groups, 256, len(anchors)), dtype=np.int32 if small else np.int64)
    columns = anchors.T.reshape(groups, 8, 1, len(anchors))
    for k in range(8):
        tables[:, 1 << k : 2 << k] = tables[:, : 1 << k] + columns[:, k]
    return tables


def table_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of shape (anchors, candidates)."""
    rows, bits, groups = planes.shape
    total = np.zeros((rows, tables.shape[2]), dtype=tables.dtype)
    plane, found = np.empty_like(total), np.empty_like(total)
    for b in reversed(range(bits)):
        np.take(tables[0], planes[:, b, 0], axis=0, out=plane, mode="clip")
        for g in range(1, groups):
            np.take(tables[g], planes[:, b, g], axis=0, out=found, mode="clip")
            plane += found
        # From the highest plane down, each step doubles what came before; the sign's plane counts negative.
        total += total
        if b == bits - 1:
            total -= plane
        else:
            total += plane
    return np.ascontiguousarray(total.T)


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores, the first ones of equal ones; the least integer counts as none."""
    if scores.shape[1] > k:
        cut = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > cut, scores == cut
        chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
    else:
        chosen = np.ones(scores.shape, dtype=bool)
    return np.nonzero(chosen & (scores > _LEAST))


def _band(positives: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The whole numbers between ``least`` and ``most`` percent of each score."""
    hundreds, rest = positives // 100, positives % 100
    return hundreds * least - (-rest * least) // 100, hundreds * most + rest * most // 100


_PAIRS = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def _matches(vectors: DataFrame, anchors: DataFrame, sizes: tuple[int, int], width: int, bits: int, k: int, band: tuple[int, int] | None) -> DataFrame:
    """Each anchor's ``k`` best others of its label or, with ``band``, for each of its
    ``positives`` the ``k`` best of other labels whose score lies in the band."""

    def pairs(candidates: pa.Table, anchors: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        planes = np.frombuffer(b"".join(candidates["planes"].to_pylist()), dtype=np.uint8).reshape(len(ids), bits, -1)
        for first in range(0, len(anchors), ANCHOR_BLOCK):
            block = anchors.slice(first, ANCHOR_BLOCK)
            own, own_labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            tables = subset_sums(matrix(block["vector"], width), bits)
            goals = [(own, np.zeros_like(own))]
            if band:
                positives = block["positives"].combine_chunks()
                count = np.diff(positives.offsets.to_numpy())
                there = np.arange(count.max()) < count[:, None]
                goals = np.zeros((2, *there.shape), dtype=np.int64)
                for goal, field in zip(goals, ("vec_id", "score"), strict=True):
                    goal[there] = positives.flatten().field(field).to_numpy()
                goals = list(zip(*goals.transpose(0, 2, 1), there.T, strict=True))
            best: list[list[np.ndarray]] = [[] for _ in goals]
            for at in range(0, len(ids), CANDIDATE_BLOCK):
                part = slice(at, at + CANDIDATE_BLOCK)
                scores = table_scores(tables, planes[part]).astype(np.int64)
                same = own_labels[:, None] == labels[part]
                for found, goal in zip(best, goals, strict=True):
                    if band:
                        low, high = _band(goal[1], *band)
                        usable = ~same & (scores >= low[:, None]) & (scores <= high[:, None]) & goal[2][:, None]
                    else:
                        usable = same & (own[:, None] != ids[part])
                    a, c = highest(np.where(usable, scores, _LEAST), k)
                    found.append(np.stack((a, ids[part][c], scores[a, c])))
            for found, goal in zip(best, goals, strict=True):
                a, other, score = np.concatenate(found, axis=1)
                order = np.lexsort((other, -score, a))
                a, other, score = a[order], other[order], score[order]
                keep = np.arange(len(a)) - np.searchsorted(a, a) < k
                a = a[keep]
                yield own[a], goal[0][a], goal[1][a], other[keep], score[keep]

    def match(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = list(pairs(candidates.sort_by("vec_id"), anchors)) if len(candidates) else []
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, dtype=np.int64)] * 5
        return pa.table(columns, names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return meet(vectors, anchors, sizes, match, _PAIRS).withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives of each vector whose vec_id is divisible by ``every``:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    The anchor's positives are its ``positives`` best others of the same label.  For
    each of them, the ``negatives`` best rows of other labels are returned whose
    score is ``least`` to ``most`` percent of the positive's; a positive with a
    negative score has none.  Equal scores are ordered by vec_id.

    Components count as whole numbers, ``floor(256 * x)``, so scores are exact; they
    must fit in 64 bits.  A row takes no part if its vec_id, label or vector is
    null or a component is null, infinite or not a number.  Of rows that share a
    vec_id, the one with the least label, then vector, counts.  Shorter vectors
    are filled up with zeros.
    """
    rows = embeddings.where(is_usable() & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    one = rows.select("vec_id", F.struct("label", scaled(SCALE).alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    vectors = materialize(one.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"), "row.vector"), "vectors")
    is_anchor = F.col("vec_id") % every == 0
    count, anchor_count, width, high, low = vectors.agg(
        F.count("*"), F.count_if(is_anchor), F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    width, bits = max(1, width or 0), max(int(high or 0), ~int(low or 0)).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = bit_planes(matrix(batch.column("vector"), width), bits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([p.tobytes() for p in planes], pa.binary())], ["vec_id", "label", "planes"])

    packed = vectors.mapInArrow(pack, "vec_id bigint, label bigint, planes binary")
    anchors, sizes = vectors.where(is_anchor), (count, anchor_count)
    best = _matches(packed, anchors, sizes, width, bits, positives, None)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    goals = materialize(anchors.join(best, anchors["vec_id"] == best["anchor_id"]).drop("anchor_id"), "anchors")
    found = _matches(packed, goals, sizes, width, bits, negatives, (least, most))
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
