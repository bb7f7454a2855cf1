from pyspark.sql import functions as F

from meterline.llm.language_id import identify_languages


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= least and most <= 1


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", 5), (2, None, "en", 5), (3, "12 34 !?", "fr", 5), (3, "12 34 !?", "fr", 5), (None, "the dog", None, None),
         (4, "le chat et le chien", "fr", 1), (5, "le chien et la souris", "fr", 1), (6, "the mouse", "en", 1), (7, "", None, 1)],
        "doc_id long, text string, lang string, score int")
    found = sorted((r.doc_id or 0, r.lang_pred, r.score == 0) for r in identify_languages(docs).collect())
    assert len(found) == 9
    assert [r for r in found if r[1] == "und"] == [(2, "und", True), (3, "und", True), (3, "und", True), (7, "und", True)]
    assert identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
