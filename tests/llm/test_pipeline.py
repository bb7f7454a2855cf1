import corpus_pipeline


def test_stages_keep_the_columns_and_drop_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    given, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        docs = corpus_pipeline.materialize(docs, name)
        counts.append(docs.count())
        assert docs.columns == given or name == corpus_pipeline.STAGES[-1][0]
    *kept, drawn = counts
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 2
    # Every text that is left has its segmentations, nearly all of them two.
    draws = [r["count"] for r in docs.groupBy("doc_id").count().collect()]
    assert len(draws) == kept[-1] and max(draws) == 2 and 1.9 * kept[-1] < drawn <= 2 * kept[-1]
