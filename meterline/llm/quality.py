"""Quality selection by importance resampling.

Two generative models of hashed n-grams, one of wanted text and one of raw
text, give every document an importance weight: the ratio of its
probabilities.  Raw text is what was labelled, whatever the label: copies and
sources that were never labelled would otherwise look unlike the target.  Adding Gumbel noise to the logarithm and keeping the k highest
sums draws k documents without replacement in proportion to their weights.

A document's n-grams (single tokens and pairs) count once each, so long texts
are not favoured.  An n-gram has a bucket in each of two tables, and the ratio
nearer to that of ordinary vocabulary holds, so that a shared bucket alone
never counts for or against a text.  Ratios are used only where the counts leave
no doubt that the models differ.  Copies and near copies with the same label
count as one document, so that a text is no evidence against itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.store import materialize
from meterline.llm.text import mix, text_blocks, token_hashes

# With far fewer buckets, rare words share theirs with so much ordinary text that they no longer stand out.
BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS
# Buckets are added up in slices of this many.
SLICE = 1 << 13
# Labelled documents that the two models learn from, at most; a hash of the id picks them.
LABELLED_DOCUMENTS = 100_000
# Log-likelihood by which a bucket's counts must favour two rates over one.
EVIDENCE = 9.0
PRIOR = 2.0
# Scale of the Gumbel noise: how far below the cut a weight may be and still be drawn.
TEMPERATURE = 0.2
# Different labelled texts that an n-gram must occur in to count.
MIN_TEXTS = 5
# Texts are near copies if all minima of a band agree: nearly always at a similarity of 0.9, hardly ever below 0.4.
BANDS = 8
BAND_MINIMA = 8


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and the two buckets of each distinct token and token pair of a block."""
    tokens, at = token_hashes(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(at)).astype(np.int64) << 2 * BUCKET_BITS
    shift = np.uint64(64 - 2 * BUCKET_BITS)
    single = owner | (tokens >> shift).astype(np.int64)
    pairs = mix(tokens[:-1] + np.uint64(3) * tokens[1:]) >> shift
    inside = owner[1:] == owner[:-1]
    double = owner[:-1][inside] | pairs[inside].astype(np.int64)
    keys = np.unique(np.concatenate((single, double)))
    return keys >> 2 * BUCKET_BITS, keys >> BUCKET_BITS & BUCKETS - 1, keys & BUCKETS - 1


def different_texts(labelled: DataFrame) -> np.ndarray:
    """Keys of the rows of ``labelled`` (key, text, wanted) without those that are
    near copies of a row with a lower key and the same label."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.zeros((len(batch), BANDS), dtype=np.uint64)
            for first, end, data, offsets in text_blocks(batch.column("text")):
                owner, one, two = _buckets(data, offsets)
                grams = (one << BUCKET_BITS | two).astype(np.uint64)
                filled, begins = np.unique(owner, return_index=True)
                for n in range(BANDS * BAND_MINIMA if len(filled) else 0):
                    band = bands[:, n // BAND_MINIMA]
                    band[first + filled] = mix(band[first + filled] + np.minimum.reduceat(mix(grams, n + 1), begins))
            ends = np.arange(0, BANDS * len(batch) + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("wanted"), pa.ListArray.from_arrays(ends, bands.view(np.int64).ravel())],
                                             ["key", "wanted", "bands"])

    sketched = labelled.mapInArrow(sketch, "key bigint, wanted boolean, bands array<bigint>")
    # A text that is no copy has the lowest key in each of its bands.
    lowest = sketched.select("key", "wanted", F.posexplode("bands").alias("n", "band")).groupBy("wanted", "n", "band").agg(F.min("key").alias("key"))
    return lowest.groupBy("key").count().where(F.col("count") == BANDS).select("key").toArrow().column("key").to_numpy()


def bucket_counts(labelled: DataFrame, keys: np.ndarray) -> DataFrame:
    """(slice, counts): n-grams of all and of the wanted rows of ``labelled`` (key,
    text, wanted) with one of ``keys``, each counted once a text.

    The slices of the first table come before those of the second; a slice holds
    both counts of a bucket side by side."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS, 2), dtype=np.int64)
        for batch in batches:
            batch = batch.filter(pa.array(np.isin(batch.column("key").to_numpy(), keys)))
            wanted = batch.column("wanted").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch.column("text")):
                owner, *tables = _buckets(data, offsets)
                for k, buckets in enumerate(tables):
                    np.add.at(totals[k, :, 0], buckets, 1)
                    np.add.at(totals[k, :, 1], buckets[wanted[first:end][owner]], 1)
        # Most buckets of a task are empty: only the others are passed on.
        places = np.flatnonzero(totals)
        slices, begins = np.unique(places // (2 * SLICE), return_index=True)
        parts = [np.split(a, begins[1:]) for a in ((places % (2 * SLICE)).astype(np.uint16), totals.reshape(-1)[places])]
        if len(slices):
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), *[pa.array([a.tobytes() for a in part], pa.binary()) for part in parts]], ["slice", "places", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, places, counts in zip(*[batch.column(c).to_pylist() for c in ("slice", "places", "counts")]):
                sums.setdefault(key, np.zeros(2 * SLICE, dtype=np.int64))[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(counts, dtype=np.int64)
        # No count exceeds the number of labelled documents.
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.astype(np.int32).tobytes() for v in sums.values()], pa.binary())], ["slice", "counts"])

    counted = labelled.mapInArrow(count, "slice int, places binary, counts binary")
    return materialize(counted.repartition("slice").mapInArrow(add, "slice int, counts binary"), "bucket-counts")


def _count_pairs(raw: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of counts of filled buckets, and how many buckets have each. They are few."""
    pairs = raw.astype(np.int64)
    pairs <<= 32
    pairs |= target
    pairs, often = np.unique(pairs[pairs >= 1 << 32], return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, often


def ordinary_ratio(raw: np.ndarray, target: np.ndarray, often: np.ndarray) -> tuple[float, float] | None:
    """Target and raw count whose ratio is that of ordinary vocabulary, which makes up
    most of the mass; None without any target count."""
    if not target.any():
        return None
    order = np.lexsort((target, raw, target / raw))
    mass = np.cumsum((raw.astype(float) * often)[order])
    unit = order[np.searchsorted(mass, mass[-1] / 2)]
    return (float(target[unit]), float(raw[unit])) if target[unit] else (float((target * often).sum()), float((raw * often).sum()))


def bucket_weights(counts: np.ndarray, unit: tuple[float, float] | None = None) -> np.ndarray:
    """Log ratio of target to raw probability by bucket; 0 where the counts show no
    difference.  ``unit`` is the ordinary ratio, by default that of these buckets."""
    raw, target = counts
    weights = np.zeros(len(raw), dtype=np.float32)
    unit = unit or ordinary_ratio(*_count_pairs(raw, target))
    if unit is None:
        return weights
    more, less = unit
    for at in range(0, len(raw), 16 * SLICE):
        part = slice(at, at + 16 * SLICE)
        own, wanted = raw[part].astype(float), target[part].astype(float)
        expected = own * more / less
        evidence = np.where(wanted > 0, wanted * np.log(np.maximum(wanted, 1) / np.maximum(expected, 1e-9)), 0) - (wanted - expected)
        ratio = np.log((wanted + PRIOR) / (expected + PRIOR))
        weights[part] = np.where((own >= MIN_TEXTS) & (evidence >= EVIDENCE) & (np.abs(ratio) > 0.5), ratio, 0)
    return weights


def learn_weights(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places in the two tables, laid end to end, with a weight, and the weights.

    The counts stay where they are; only different pairs of them and the weights
    other than 0 come to the driver."""
    of_table = BUCKETS // SLICE

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for key, own in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                yield key, np.frombuffer(own, dtype=np.int32).reshape(SLICE, 2).T

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, own in slices(batches):
            raw, target, often = _count_pairs(*own)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(raw), key // of_table)), pa.array(raw), pa.array(target), pa.array(often)], ["which", "raw", "target", "often"])

    found = (counts.mapInArrow(pairs, "which bigint, raw bigint, target bigint, often bigint").groupBy("which", "raw", "target")
             .agg(F.sum("often").alias("often")).toArrow())
    which, *found = [found.column(c).to_numpy() for c in ("which", "raw", "target", "often")]
    units = [ordinary_ratio(*[column[which == k] for column in found]) for k in range(2)]

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, own in slices(batches):
            if units[key // of_table]:
                ratios = bucket_weights(own, units[key // of_table])
                at = np.flatnonzero(ratios)
                yield pa.RecordBatch.from_arrays([pa.array((at + key * SLICE).astype(np.int32)), pa.array(ratios[at])], ["place", "weight"])

    learned = counts.mapInArrow(weights, "place int, weight float").toArrow()
    return learned.column("place").to_numpy(), learned.column("weight").to_numpy()


def weigh(docs: DataFrame, places: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``docs`` as a struct column ``document``, with log_weight and sample_key."""
    model = docs.sparkSession.sparkContext.broadcast((places, weights))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col("text").alias("text"),
                       F.xxhash64("doc_id", F.lit("gumbel")).alias("noise"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros(2 * BUCKETS, dtype=np.float32)
        tables[model.value[0]] = model.value[1]
        for batch in batches:
            found = np.zeros(len(batch))
            for first, end, data, offsets in text_blocks(batch.column("text")):
                owner, one, two = _buckets(data, offsets)
                first_table, second_table = tables[one], tables[BUCKETS + two]
                ratio = np.where(np.abs(first_table) < np.abs(second_table), first_table, second_table)
                found[first:end] = np.bincount(owner, ratio, end - first)
            uniform = ((batch.column("noise").to_numpy().view(np.uint64) >> np.uint64(11)) + np.uint64(1)) / float(1 << 53)
            keys = found - TEMPERATURE * np.log(-np.log(np.minimum(uniform, 1 - 1e-16)))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(found), pa.array(keys)], ["document", "log_weight", "sample_key"])

    document = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(score, f"document {document}, log_weight double, sample_key double")


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of the one column of ``values``, by narrowing counts."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    above = 0
    while low < high:
        width = (high - low) / 1024
        if low + width <= low or high - width >= high:
            break
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(1023))
        inside = values.where((F.col(name) >= low) & (F.col(name) <= high))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high"))
        for row in sorted(bins.collect(), reverse=True):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def _cut(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """The weighed documents and the least key that is drawn."""
    known = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.expr("coalesce(min(quality) = 1 and max(toxic) = 0, false)").alias("wanted"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where("text is not null").select("text", "wanted").distinct()
    labelled = materialize(texts.select(F.xxhash64("text", "wanted").alias("key"), "text", "wanted"), "labelled")
    weighed = weigh(docs, *learn_weights(bucket_counts(labelled, different_texts(labelled))))
    keys = materialize(weighed.select("log_weight", "sample_key"), "importance")
    # As many as would pass if each were kept with its weight as probability.
    k = keys.agg(F.sum(F.least(F.lit(1.0), F.exp(F.greatest(F.col("log_weight") / TEMPERATURE, F.lit(-700.0)))))).first()[0]
    return weighed, kth_largest(keys.select("sample_key"), max(1, round(k))) if k is not None else 0.0


def importance_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Weigh all ``docs`` (doc_id, text) towards those that ``labels``
    (doc_id, quality, toxic) call good and not toxic, and draw a sample.

    Returns doc_id, log_weight, sample_key and kept for every row.  Noise
    depends on doc_id alone: repeated rows get equal keys and stay or go
    together.  Null and empty texts have the weight 1.  Without labelled good
    documents all weights are 1 and everything is kept.
    """
    weighed, cut = _cut(docs.select("doc_id", "text"), labels)
    return weighed.select("document.doc_id", "log_weight", "sample_key", (F.col("sample_key") >= cut).alias("kept"))


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``importance_sample`` keeps, all columns."""
    weighed, cut = _cut(docs, labels)
    return weighed.where(F.col("sample_key") >= cut).select("document.*")


def importance_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance sample of all ``documents``."""
    return importance_sample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
