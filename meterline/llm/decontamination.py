"""Benchmark passages in documents, by SimHash of item-sized windows.

A document window as long as a benchmark item gets a 64-bit SimHash of its
weighted five-word shingles.  Fingerprints are cut into eight blocks; two that
differ in at most 23 bits differ in at most two bits of some block, so looking
up each block with all changes of up to two bits misses none of them.  What is
found is compared exactly on the weighted shingles.

A window that shares no shingle with any item cannot be similar to one, so
fingerprints are made only where a shingle of an item occurs.  Everything is
written with DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.store import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
BLOCKS = 8
BLOCK_CHANGES = 2
RADIUS = BLOCKS * (BLOCK_CHANGES + 1) - 1

# Weights are kept as whole numbers, so that sums are exact.
_WEIGHT = 27720


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of every ``size`` consecutive words, by position."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def _fingerprints(rows: DataFrame, *key: str) -> DataFrame:
    """SimHash, total weight and shingles by ``key`` of rows (key, shingle, weight)."""
    votes = [F.sum(F.when(F.expr(f"shiftright(shingle, {bit}) & 1 = 1"), F.col("weight")).otherwise(-F.col("weight"))).alias(f"bit{bit}") for bit in range(64)]
    found = rows.groupBy(*key).agg(F.sum("weight").alias("total"), F.collect_list("shingle").alias("shingles"), *votes)
    bits = [F.when(F.col(f"bit{bit}") > 0, F.expr(f"shiftleft(1L, {bit})")).otherwise(F.lit(0).cast("long")) for bit in range(64)]
    return found.select(*key, "total", "shingles", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def _block(fingerprint: str) -> Column:
    """The bits of each block, in rows (block, bits)."""
    return F.posexplode(F.array(*[F.expr(f"int(shiftright({fingerprint}, {8 * b}) & 255)") for b in range(BLOCKS)]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Windows of ``docs`` (doc_id, text) that repeat an item of ``benchmark``
    (item_id, text): row_key, doc_id, item_id, first_word, n_words, similarity.

    A window is as long as the item, and the weighted Jaccard similarity of
    their sets of five-word shingles is at least 0.75.  A shingle weighs one by
    the number of items that have it; one that no item has weighs as much as
    the others of its window on average, so that an edit counts no more in a
    passage that many items share.  Case and punctuation don't count.  An
    item of fewer than five words must occur as it is; items and texts without
    words match nothing.  ``row_key`` identifies the document's row also where
    doc_id is null or repeated; rows that repeat are reported once.
    """
    items = (benchmark.select("item_id", _words("text").alias("words")).withColumn("n_words", F.size("words")).where("n_words > 0")
             .withColumn("size", F.least("n_words", F.lit(SHINGLE_WORDS))).distinct())
    items = materialize(items.withColumn("item", F.xxhash64("item_id", "words")), "items")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    by_size = lambda words: F.concat(*[F.when(F.col("size") == s, _shingles(words, s)).otherwise(F.array().cast("array<bigint>")) for s in sizes or [SHINGLE_WORDS]])
    placed = items.select("item", "item_id", "n_words", "size", F.posexplode(by_size(F.col("words"))).alias("place", "shingle"))
    weights = placed.groupBy("shingle").agg((F.lit(_WEIGHT) / F.count_distinct("item")).cast("long").alias("weight"))
    placed = materialize(placed, "item-shingles")
    weights = materialize(weights, "weights")

    # Where shingles of items occur, and the item-sized windows that they call for.
    key = F.xxhash64("doc_id", "text").alias("row_key")
    worded = docs.select(key, "doc_id", _words("text").alias("words"))
    starts = []
    for size in sizes:
        found = worded.select("row_key", F.posexplode(_shingles(F.col("words"), size)).alias("at", "shingle"))
        own = placed.where(F.col("size") == size).select("shingle", "place", "n_words", "size")
        starts.append(found.join(own, "shingle").select("row_key", "size", "n_words", (F.col("at") - F.col("place")).alias("first_word")))
    empty = "row_key bigint, doc_id bigint, item_id bigint, first_word int, n_words int, similarity double"
    if not starts:
        return docs.sparkSession.createDataFrame([], empty)
    starts = materialize(reduce(DataFrame.union, starts).distinct(), "windows")

    # Only documents with such windows are read again.
    hit = worded.join(starts.select("row_key").distinct(), "row_key", "left_semi").dropDuplicates(["row_key"])
    begin = F.greatest("first_word", F.lit(0))
    length = F.least(F.col("first_word") + F.col("n_words"), F.size("words")) - begin
    windows = starts.join(hit, "row_key").select("row_key", "doc_id", "size", "n_words", "first_word", F.slice("words", begin + 1, length).alias("words"))
    window = ("row_key", "doc_id", "n_words", "first_word")
    typical = F.avg("weight").over(Window.partitionBy(*window)).cast("long")
    weighed = (windows.select(*window, F.explode(F.array_distinct(by_size(F.col("words")))).alias("shingle"))
               .join(weights, "shingle", "left").withColumn("weight", F.coalesce("weight", typical)))
    windows = materialize(_fingerprints(weighed, *window), "fingerprints")
    wanted = _fingerprints(placed.select("item", "item_id", "n_words", "shingle").distinct().join(weights, "shingle"), "item", "item_id", "n_words")

    changes = F.filter(F.sequence(F.lit(0), F.lit(255)), lambda m: F.bit_count(m) <= BLOCK_CHANGES)
    index = (wanted.select("item", "n_words", _block("fingerprint").alias("block", "bits"))
             .select("item", "n_words", "block", "bits", F.explode(changes).alias("change"))
             .select("item", "n_words", "block", F.col("bits").bitwiseXOR(F.col("change")).alias("bits")))
    near = (windows.select(*window, _block("fingerprint").alias("block", "bits")).join(index, ["n_words", "block", "bits"])
            .select(*window, "item").distinct())
    theirs = wanted.select("item", "item_id", F.col("total").alias("item_total"), F.col("shingles").alias("item_shingles"), F.col("fingerprint").alias("item_fingerprint"))
    pairs = (near.join(windows.drop("doc_id"), ["row_key", "n_words", "first_word"]).join(theirs, "item")
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS))
    both = (pairs.select(*window, "item", "item_id", "total", "item_total", F.explode_outer(F.array_intersect("shingles", "item_shingles")).alias("shingle"))
            .join(weights, "shingle").groupBy(*window, "item", "item_id", "total", "item_total").agg(F.sum("weight").alias("both")))
    similarity = F.col("both") / (F.col("total") + F.col("item_total") - F.col("both"))
    return (both.withColumn("similarity", similarity).where(F.col("similarity") >= MIN_SIMILARITY)
            .select("row_key", "doc_id", "item_id", "first_word", "n_words", "similarity"))


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The best window for each document and item that it repeats; documents
    without a benchmark passage have no row."""
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    return (find_leaks(docs, benchmark).groupBy("row_key", "doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.first_word", "best.n_words", "best.similarity"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    leaks = materialize(find_leaks(docs, benchmark).select(F.col("row_key").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["leak"], "left_anti")


def leak_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    return leak_report(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
