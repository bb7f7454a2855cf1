"""Interpolated modified Kneser-Ney model of word pairs, and texts scored by it.

Spark counts words and pairs of neighbouring words of all training documents.
Each table is cut into shards by the leading bits of its hashed keys, and each
shard is stored as sorted arrays in the cluster's shared folder.  Scoring
tasks memory-map these files and look up whole batches of keys, so the model
may be far larger than a worker's memory.

Mappers send every distinct key of a few megabytes of text once, so that very
frequent words cost no more than others.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.store import materialize
from meterline.llm.text import text_blocks, word_hashes
from meterline.session import scratch_path

# Bytes of training text for each shard of a table.
SHARD_BYTES = 48 << 20
# Bytes of text that are counted, or scored, together.
COUNT_BYTES = 8 << 20
SCORE_BYTES = 2 << 20

# Codes of the text's end, which is a token, and of its beginning, which only precedes one.
END = np.uint64(0xFEDCBA9876543210)
BEGIN = np.uint64(0x0123456789ABCDEF)

_WORD, _PAIR, _FOLLOWS = "word", "pair", "follows"


def token_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the tokens of a block of texts, of the token before each, and offsets by text."""
    words, at = word_hashes(data, offsets)
    tokens = np.insert(words, at[1:], END)
    at = at + np.arange(len(at))
    before = np.roll(tokens, 1)
    before[at[:-1]] = BEGIN
    return tokens, before, at


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """32 bits of the first word's code, then 32 of the second's: a word's followers stand together."""
    return (before & np.uint64(0xFFFFFFFF00000000)) | (tokens >> np.uint64(32))


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and counts, compressed byte plane by byte plane."""
    planes = keys.view(np.uint8).reshape(-1, 8).T.tobytes() + counts.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8).reshape(16, -1)
    return np.ascontiguousarray(planes[:8].T).view(np.uint64)[:, 0], np.ascontiguousarray(planes[8:].T).view(np.int64)[:, 0]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _in_shards(kind: str, keys: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[tuple[str, int, bytes]]:
    """Cut sorted keys at equal distances of their leading 32 bits."""
    cuts = np.searchsorted(keys >> np.uint64(32), [(s << 32) // shards for s in range(shards + 1)])
    for shard in range(shards):
        part = slice(cuts[shard], cuts[shard + 1])
        if part.start < part.stop:
            yield kind, shard, _pack(keys[part], counts[part])


def _record(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    kinds, shards, packed = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(shards, pa.int32()), pa.array(packed, pa.binary())], ["kind", "shard", "packed"])


_PACKED = "kind string, shard int, packed binary"


def _counter(shards: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, size = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, parts in ((_WORD, words), (_PAIR, pairs)):
                for row in _in_shards(kind, *np.unique(np.concatenate(parts), return_counts=True), shards):
                    yield _record([row])
                parts.clear()

        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                tokens, before, _ = token_codes(data, offsets)
                words.append(tokens)
                pairs.append(pair_keys(before, tokens))
                size += len(data) + len(offsets)
                if size >= COUNT_BYTES:
                    yield from flush()
                    size = 0
        if words:
            yield from flush()

    return count


def local_folder(path: str) -> str:
    """The folder as tasks open it; memory mapping needs one in the file system."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the model is memory-mapped: spark.checkpoint.dir must be a mounted folder, not {parts.scheme}://")
    return parts.path


def _store(folder: str, name: str, shard: int, **arrays: np.ndarray) -> None:
    """Write arrays under their final names at once, as a repeated task may write them again."""
    for key, values in arrays.items():
        path = os.path.join(folder, f"{name}-{key}-{shard}.npy")
        own = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
        with open(own, "wb") as file:
            np.save(file, values)
        os.replace(own, path)


def _merger(folder: str, shards: int) -> Callable:
    """Merge the parts of each shard, store it, and return counts of counts,
    totals and, for pairs, how many words each second word follows."""

    def finish(kind: str, shard: int, parts: list) -> Iterator[pa.RecordBatch]:
        keys, counts = _sum_by_key(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        _store(folder, kind, shard, keys=keys, counts=counts.astype(np.int64))
        few = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        totals = np.array([len(keys), counts.sum(), *few], dtype=np.uint64)
        yield _record([(f"{kind}-totals", shard, totals.tobytes())])
        if kind == _PAIR:
            first = np.flatnonzero(np.concatenate(([True], (keys[1:] ^ keys[:-1]) >> np.uint64(32) > 0)))
            ones, twos, more = (np.add.reduceat(x.astype(np.int64), first) for x in (counts == 1, counts == 2, counts > 2))
            _store(folder, "context", shard, keys=keys[first] >> np.uint64(32) << np.uint64(32),
                   counts=np.stack([np.add.reduceat(counts, first), ones, twos, more], axis=1))
            seconds = np.unique(keys << np.uint64(32), return_counts=True)
            for row in _in_shards(_FOLLOWS, *seconds, shards):
                yield _record([row])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for kind, shard, packed in zip(*(batch.column(c).to_pylist() for c in ("kind", "shard", "packed"))):
                if current not in (None, (kind, shard)):
                    yield from finish(*current, parts)
                    parts = []
                current = kind, shard
                parts.append(_unpack(packed))
                if len(parts) > 64:
                    parts = [_sum_by_key(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))]
        if parts:
            yield from finish(*current, parts)

    return merge


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Discounts for counts of one, two, and three or more, from counts of counts.

    Where a small corpus has too few of a count to estimate one, it is half the count.
    """
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    found = []
    for count, here, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4)):
        value = count - (count + 1) * y * above / here if here and above else count / 2
        found.append(min(max(value, 0.05), count - 0.05))
    return tuple(found)


@dataclass(frozen=True)
class Model:
    """Where the arrays are and the figures that hold for the whole model."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    # Share of the first-order mass that discounts set free for words never seen.
    freed: float

    def find(self, name: str, keys: np.ndarray) -> np.ndarray:
        """The stored counts of sorted keys; 0 for a key that isn't there."""
        out = None
        cuts = np.searchsorted(keys >> np.uint64(32), [(s << 32) // self.shards for s in range(self.shards + 1)])
        for shard in np.flatnonzero(np.diff(cuts)):
            own, counts = _mapped(self.folder, name, int(shard))
            if out is None:
                out = np.zeros((len(keys), *counts.shape[1:]), dtype=np.int64)
            part = keys[cuts[shard] : cuts[shard + 1]]
            if len(own):
                at = np.minimum(np.searchsorted(own, part), len(own) - 1)
                same = own[at] == part
                out[cuts[shard] : cuts[shard + 1]][same] = counts[at[same]]
        return out

    def probabilities(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token after the one before it, and its plain count."""
        if not self.tokens:
            return np.ones(len(tokens)), np.zeros(len(tokens), dtype=np.int64)
        words, which = np.unique(tokens, return_inverse=True)
        counts = self.find(_WORD, words)[which]
        short = words >> np.uint64(32) << np.uint64(32)
        follows = self.find(_FOLLOWS, short)[which]
        taken = np.array([0.0, *self.word_discounts])[np.minimum(follows, 3)]
        lower = (follows - taken) / self.pairs + self.freed / (self.vocabulary + 1)
        keys, which = np.unique(pair_keys(before, tokens), return_inverse=True)
        pairs = self.find(_PAIR, keys)[which]
        heads, which = np.unique(before >> np.uint64(32) << np.uint64(32), return_inverse=True)
        context = self.find("context", heads)[which].astype(float)
        seen = np.maximum(context[:, 0], 1)
        taken = np.array([0.0, *self.pair_discounts])[np.minimum(pairs, 3)]
        spare = np.where(context[:, 0] > 0, context[:, 1:] @ np.array(self.pair_discounts) / seen, 1.0)
        return (pairs - taken) / seen + spare * lower, counts


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str, shard: int) -> tuple[np.ndarray, np.ndarray]:
    path = os.path.join(folder, f"{name}-keys-{shard}.npy")
    if not os.path.exists(path):  # no key fell into this shard
        return np.zeros(0, dtype=np.uint64), np.zeros((0, 4) if name == "context" else 0, dtype=np.int64)
    return np.load(path, mmap_mode="r"), np.load(path.replace("-keys-", "-counts-"), mmap_mode="r")


def train(docs: DataFrame) -> Model:
    """Count all words and pairs of ``docs`` (text) and store the model."""
    spark = docs.sparkSession
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    path = scratch_path(spark, "language-model")
    folder = local_folder(path)
    os.makedirs(folder, exist_ok=True)
    by_shard = lambda df: df.repartition(int(2 * shards), "kind", "shard").sortWithinPartitions("kind", "shard")
    merged = materialize(by_shard(texts.mapInArrow(_counter(shards), _PACKED)).mapInArrow(_merger(folder, shards), _PACKED), "counts")
    follows = materialize(by_shard(merged.where(F.col("kind") == _FOLLOWS)).mapInArrow(_merger(folder, shards), _PACKED), "follows")
    totals = {kind: np.zeros(6, dtype=np.int64) for kind in (_WORD, _PAIR, _FOLLOWS)}
    for row in merged.union(follows).where("kind like '%-totals'").collect():
        totals[row["kind"].removesuffix("-totals")] += np.frombuffer(row["packed"], dtype=np.int64)
    by_pair, by_word = discounts(*map(int, totals[_PAIR][2:])), discounts(*map(int, totals[_FOLLOWS][2:]))
    words, pairs = int(totals[_FOLLOWS][0]), int(totals[_PAIR][0])
    one, two = map(int, totals[_FOLLOWS][2:4])
    freed = (by_word[0] * one + by_word[1] * two + by_word[2] * (words - one - two)) / max(1, pairs)
    return Model(folder, shards, int(totals[_WORD][1]), int(totals[_WORD][0]), pairs, by_pair, by_word, freed)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of
    ``docs`` (doc_id, held_out, text); perplexity is 10 ** (-score / n_tokens)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.log10(model.tokens + model.vocabulary + 1)
        for batch in batches:
            columns = [[], [], [], []]
            for _, _, data, offsets in text_blocks(batch.column("text"), SCORE_BYTES):
                tokens, before, at = token_codes(data, offsets)
                chances, counts = model.probabilities(before, tokens)
                columns[0].append(np.diff(at))
                columns[1].append(np.add.reduceat((counts > 0).astype(np.int64), at[:-1]))
                columns[2].append(np.add.reduceat(np.log10(counts + 1) - base, at[:-1]))
                columns[3].append(np.add.reduceat(np.log10(chances), at[:-1]))
            if columns[0]:
                n, known, plain, full = map(np.concatenate, columns)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), pa.array(n), pa.array(known),
                     pa.array(np.full(len(n), model.tokens)), pa.array(plain), pa.array(full)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        run, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def score_documents(docs: DataFrame, folds: int = 7, held_fold: int = 2) -> DataFrame:
    """Train on ``docs`` (doc_id, text) outside the held-out fold, score all.

    Folds go by the CRC-32 of doc_id; a null doc_id is not held out.  Null and
    empty texts consist of their end alone.  ``base_score`` is the log10
    probability under single words with add-one smoothing, ``score`` the model's.  Words are
    separated by white space and A-Z is lower-cased.  If nothing is left to
    train on, every token has probability 1.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_fold, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    return score(docs, train(docs.where("not held_out")))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
