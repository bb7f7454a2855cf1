import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from meterline.llm.quality import BUCKETS, bucket_weights, importance_sample, keep_quality, kth_largest


def test_labelled_documents_are_told_apart(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    kept = (importance_sample(docs, labels).join(labels, "doc_id").groupBy("quality", "toxic")
            .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect())
    share = {(r.quality, r.toxic): r.share for r in kept}
    assert share[1, 0] > 0.95 and share[0, 0] < 0.3 and share[1, 1] < 0.5


def test_rare_words_count_among_many_others(spark):
    # Made-up words: 1.2 million that occur once, and one that only 20 toxic texts have.
    rng = random.Random(3)
    rows = [(i, " ".join([f"{rng.getrandbits(48):x}" for _ in range(800)] + ["usual"] + ["vile"] * (i < 20))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(1500).selectExpr("id as doc_id", "1 as quality", "int(id < 20) as toxic")
    found = {r.doc_id: r.log_weight for r in importance_sample(docs, labels).collect()}
    assert max(found[i] for i in range(20)) < -1 and sum(found[i] < -1 for i in range(20, 1500)) == 0


def test_few_different_texts_are_enough_but_copies_are_not(spark):
    # Made-up texts: 15 of 6,000 share a toxic word; 40 toxic near copies share a harmless one.
    rng = random.Random(5)
    text = lambda: " ".join(f"w{rng.randrange(3000)}" for _ in range(40))
    copied = text()
    rows = [(i, f"{text()} vile") for i in range(15)] + [(i, f"{copied} garden no{i}") for i in range(15, 55)] + [(i, text()) for i in range(55, 6000)]
    docs = spark.createDataFrame([*rows, (6000, "some vile words"), (6001, "a garden")], "doc_id long, text string")
    labels = spark.range(6000).selectExpr("id as doc_id", "1 as quality", "int(id < 55) as toxic")
    found = {r.doc_id: r.log_weight for r in importance_sample(docs, labels).where("doc_id >= 6000").collect()}
    assert found[6000] < -1 and found[6001] == 0


def test_odd_rows(spark):
    schema = "doc_id long, text string, document string, sample_key int"
    docs = spark.createDataFrame([(1, "a b", "x", 1), (1, "a b", "x", 1), (2, None, None, None), (None, "", "y", 2)], schema)
    labels = spark.createDataFrame([(1, None, None), (1, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert importance_sample(docs, labels).where("kept").count() == 4
    assert sorted(keep_quality(docs, labels).collect(), key=str) == sorted(docs.collect(), key=str)
    assert keep_quality(docs.limit(0), labels).count() == 0
    assert keep_quality(docs, labels.limit(0)).count() == 4


def test_kth_largest(spark):
    values = [0.5, 0.5, 0.5, -3.0, 1e-9, 2e-9, 7.25, 1e6]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_largest(df, k) for k in range(1, 9)] == sorted(values, reverse=True)


def test_weighing_buckets_takes_little_memory():
    raw = np.random.default_rng(1).integers(0, 40, BUCKETS, dtype=np.int32)
    raw[:3] = 1000
    wanted = raw // 2
    wanted[:2] = 0, 1000
    tracemalloc.start()
    weights = bucket_weights(np.stack((raw, wanted)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights[0] < -1 and weights[1] > 0.5 and weights[2] == 0
    assert peak < 45 * BUCKETS


def test_counts_stay_on_the_executors(spark):
    docs = spark.createDataFrame([(i, f"some made up text no {i}") for i in range(50)], "doc_id long, text string")
    labels = spark.range(50).selectExpr("id as doc_id", "int(id % 2) as quality", "0 as toxic")
    tracemalloc.start()
    importance_sample(docs, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * BUCKETS
