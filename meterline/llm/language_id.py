"""Language identification by naive Bayes over hashed character n-grams.

Letters are lower-cased, everything else counts as a word boundary, and pairs
and triples of characters are hashed to a fixed number of buckets.  The
log-probabilities form a matrix of (buckets x languages), which is broadcast;
its size depends on the number of languages only.  Whole batches of texts are
scored at once by summing matrix rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.text import text_blocks

BUCKET_BITS = 16
# Labelled documents that the model learns from, at most; a hash of the id picks them.
TRAINING_DOCUMENTS = 50_000
TRAINING_TASKS = 12
# Overlapping n-grams repeat each other's evidence: a text counts as this many at most.
EVIDENCE = 40.0
SMOOTHING = 0.5

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For every code point the lower-case letter, or 0 if it is none."""
    if not _letters:
        table = np.zeros(0x110000, dtype=np.uint32)
        for code in range(0x110000):
            c = chr(code)
            if c.isalpha():
                low = c.lower()
                table[code] = ord(low) if len(low) == 1 else code
        _letters.append(table)
    return _letters[0]


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket and text of each n-gram, number of letters of each text).

    Every text is taken to begin and end with a boundary.
    """
    texts = len(offsets) - 1
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    letters = np.insert(_letter_table()[codes], starts[1:], 0)
    owner = np.repeat(np.arange(texts), np.diff(starts) + 1)
    n_letters = np.bincount(owner[letters > 0], minlength=texts)
    before = np.concatenate(([0], letters[:-1])).astype(np.uint32)
    after = np.concatenate((letters[1:], [0])).astype(np.uint32)
    centre = np.flatnonzero(letters > 0)
    a, b, c = before[centre], letters[centre], after[centre]
    shift = np.uint32(32 - BUCKET_BITS)
    two = (b * np.uint32(0x9E3779B1) + c * np.uint32(0x85EBCA77) + np.uint32(1)) * np.uint32(0xC2B2AE3D)
    three = (two + a * np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1)
    return np.concatenate((two >> shift, three >> shift)), np.tile(owner[centre], 2), n_letters


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-probability matrix, from (doc_id, text, lang).

    Rows with a null text or language teach nothing.  At most about
    ``TRAINING_DOCUMENTS`` are read in full; counts are added up by Spark.
    """
    known = docs.where("text is not null and lang is not null")
    share = TRAINING_DOCUMENTS / max(1, known.count())
    # 63 bits of hash, so that the share doesn't round to nothing for any number of documents.
    sample = known.where(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("train")), 1) <= F.lit(int(min(1.0, share) * (2**63 - 1024))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, end, data, offsets in text_blocks(batch.column("text")):
                buckets, owner, _ = _features(data, offsets)
                names, which = np.unique(langs[first:end].astype(str), return_inverse=True)
                for k, name in enumerate(names):
                    add = np.bincount(buckets[which[owner] == k], minlength=1 << BUCKET_BITS)
                    counts[name] = counts.get(name, 0) + add
        for name, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at].astype(np.int64))], ["lang", "bucket", "n"])

    rows = (sample.select("lang", "text").repartition(TRAINING_TASKS).mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(rows.column("lang").to_pylist(), dtype=object)
    langs = sorted(set(names))
    totals = np.full((1 << BUCKET_BITS, len(langs)), SMOOTHING)
    for k, lang in enumerate(langs):
        own = names == lang
        totals[rows.column("bucket").to_numpy()[own], k] += rows.column("n").to_numpy()[own]
    return langs, np.log(totals / totals.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, langs: list[str], matrix: np.ndarray) -> DataFrame:
    """``docs`` (doc_id, held_out, text) with lang_pred and score instead of text.

    A null text, one without letters, or a model without languages gives
    ``und`` with score 0.  Otherwise score is the posterior probability of the
    language, between 0 and 1; ties go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast(matrix)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = np.full(len(batch), "und", dtype=object), np.zeros(len(batch))
            for first, end, data, offsets in text_blocks(batch.column("text")):
                buckets, owner, n_letters = _features(data, offsets)
                at = np.flatnonzero(n_letters)
                if not len(at) or not langs:
                    continue
                sums = np.stack([np.bincount(owner, model.value[buckets, k], end - first) for k in range(len(langs))], axis=1)[at]
                sums *= (np.minimum(2 * n_letters[at], EVIDENCE) / (2 * n_letters[at]))[:, None]
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                best = odds.argmax(axis=1)
                found[first + at] = np.array(langs, dtype=object)[best]
                scores[first + at] = 1 / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.string()), pa.array(scores)],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(label, "doc_id bigint, held_out boolean, lang_pred string, score double")


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang).

    One fold of ``folds``, by the CRC-32 of doc_id, is held out of training.
    Returns doc_id, held_out, lang_pred and score; repeated rows stay, and a
    null doc_id is not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict(docs, *train(docs.where("not held_out")))


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all ``documents``."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
