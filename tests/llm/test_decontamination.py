import random
import re

from pyspark.sql import functions as F

from meterline.llm.decontamination import drop_leaks, leak_report


def test_passages_match_a_plain_search(spark, sf_dir):
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = {(d.doc_id, i.item_id) for i in items.collect() for d in docs.where(F.col("text").contains(i.text)).collect()}
    found = leak_report(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def shingles(text):
    return {tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))}


def test_edited_passages_match_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    items = [(i, text(rng.choice([30, 45, 60]))) for i in range(12)]
    rows = []
    for doc_id in range(150):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randrange(4)):
            passage[rng.randrange(len(passage))] = "changed"
        if doc_id % 3 == 0:
            passage.insert(rng.randrange(len(passage)), "added")
        rows.append((doc_id, text(rng.randrange(40)) + passage + text(rng.randrange(40))))
    expected = set()
    for doc_id, doc in rows:
        for item_id, item in items:
            own = shingles(item)
            for at in range(-len(item) + 5, len(doc) - 4):
                window = shingles(doc[max(at, 0) : at + len(item)])
                if len(own & window) >= 0.75 * len(own | window):
                    expected.add((doc_id, item_id))
    frame = lambda rows, name: spark.createDataFrame([(i, ", ".join(t).upper()) for i, t in rows], f"{name} long, text string")
    found = leak_report(frame(rows, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_edited_copies_of_shared_passages(spark):
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    twice, shared = text(50), text(100)
    questions = {i: text(8) for i in range(10, 20)}
    items = [(i, " ".join(twice)) for i in (1, 2)] + [(i, " ".join(shared + q)) for i, q in questions.items()] + [(i, " ".join(shared)) for i in range(20, 30)]
    edited = lambda passage: " ".join(text(20) + passage[:25] + ["changed"] + passage[26:] + text(20))
    docs = spark.createDataFrame([(1, edited(twice)), (2, edited(shared)), (3, edited(shared + questions[10])), (4, " ".join(text(30) + shared[:30] + text(60)))], "doc_id long, text string")
    found = leak_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs >= {(1, 1), (1, 2), (3, 10)} | {(2, i) for i in range(20, 30)} and all(doc_id != 4 for doc_id, _ in pairs)


def test_odd_rows(spark):
    schema = "doc_id long, text string, item_id int, size int"
    docs = spark.createDataFrame(
        [(1, None, 1, 1), (2, "", 1, 1), (None, "x one two three y", 1, 1), (4, "one two", 1, 1), (5, "a b c d e f", None, None), (5, "a b c d e f", None, None), (5, "clean", 0, 0)], schema)
    items = spark.createDataFrame([(1, "One two, three!", 9), (2, None, 9), (3, "...", 9), (4, "a b c d e f", 9), (4, "a b c d e f", 9)], "item_id long, text string, doc_id int")
    assert sorted((r.doc_id or 0, r.item_id) for r in leak_report(docs, items).collect()) == [(0, 1), (5, 4)]
    left = drop_leaks(docs, items)
    assert left.columns == docs.columns and sorted((r.doc_id, r.text) for r in left.collect() if r.text) == [(4, "one two"), (5, "clean")]
    assert leak_report(docs, items.limit(0)).count() == 0 and leak_report(docs.limit(0), items).count() == 0
    assert drop_leaks(docs, items.limit(0)).count() == 7
