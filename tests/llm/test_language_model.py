import math
import re
import zlib
from collections import Counter

import numpy as np

from meterline.llm.language_model import BEGIN, END, score_documents, token_codes, train


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_counts_and_base_score(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(900001, None), (900002, ""), (900003, " \n "), (900002, "")], docs.schema))
    rows = docs.collect()
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows}
    counts = Counter(w for r in rows if not held[r.doc_id] for w in words(r.text))
    total, vocabulary = sum(counts.values()), len(counts)
    expected = sorted(
        (r.doc_id, held[r.doc_id], len(ws := words(r.text)), sum(w in counts for w in ws), total,
         round(sum(math.log10((counts[w] + 1) / (total + vocabulary + 1)) for w in ws), 6)) for r in rows)
    found = score_documents(docs).collect()
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    # The model beats plain word counts on text that it has not seen.
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)


def test_probabilities_sum_to_one(spark):
    texts = [("a b a c d a b",), ("b a d e",), ("a b b c",), (None,)]
    model = train(spark.createDataFrame(texts, "text string"))
    data = np.frombuffer(b"a b c d e", dtype=np.uint8)
    tokens, _, _ = token_codes(data, np.array([0, len(data)]))
    unseen = np.array([12345], dtype=np.uint64)
    for before in (*tokens[:-1], BEGIN, unseen[0]):
        chances, _ = model.probabilities(np.full(7, before, dtype=np.uint64), np.concatenate((tokens, unseen)))
        assert abs(chances.sum() - 1) < 1e-9 and (chances > 0).all()
    assert tokens[-1] == END


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string, held_out int, score int")).count() == 0
