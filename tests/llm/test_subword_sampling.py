import math
import os
from collections import Counter

import pytest
import sentencepiece

from meterline.llm.subword_sampling import decode_pieces, default_pieces, sample_segmentations


@pytest.fixture(scope="module")
def pieces():
    return default_pieces()


def test_round_trip_and_odd_texts(spark, small_dir, pieces):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = ["", None, " ", "  two  spaces ", "a", "tab\tand\nline", "▁ literal ▁", "日本語 🎉 ́x", "x" * 500, "\x00"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(odd)], docs.schema))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_pieces(sample_segmentations(docs, pieces, 3), pieces).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert all(model.decode(r.pieces) == texts[r.doc_id] for r in rows if r.doc_id >= 0)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    assert all(0 < r.inclusion <= 1 and r.log_prob <= 1e-9 for r in rows)
    assert Counter(r.doc_id for r in rows)[0] == 3


def test_sample_follows_the_model(spark, pieces):
    """Over many keys, segmentations of one short text occur as often as inclusion says."""
    n = 4000
    docs = spark.createDataFrame([(i, "the cat") for i in range(n)], "doc_id long, text string")
    rows = sample_segmentations(docs, pieces, 2).collect()
    first = Counter(tuple(r.pieces) for r in rows if r.draw == 1)
    log_prob = {tuple(r.pieces): r.log_prob for r in rows}
    for ids, count in first.most_common(5):
        p = math.exp(log_prob[ids])
        assert abs(count - n * p) < 5 * math.sqrt(n * p * (1 - p)) + 1
    # Weighing by the inclusion probability estimates the total probability, which is 1.
    assert abs(sum(math.exp(r.log_prob) / r.inclusion for r in rows) / n - 1) < 0.1
    again = sample_segmentations(docs.where("doc_id = 7"), pieces, 2).collect()
    assert again == [r for r in rows if r.doc_id == 7]


def all_segmentations(text, model):
    """Every way to cut the text into pieces of the model, by their ids."""
    ids = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not model.is_byte(i)}
    text = "▁" + text.replace(" ", "▁")
    ways = [[()]] + [[] for _ in text]
    for end in range(1, len(text) + 1):
        for start in range(end):
            # Pieces don't reach over the start of a word.
            if (piece := ids.get(text[start:end])) is not None and "▁" not in text[start + 1 : end]:
                ways[end] += [(*way, piece) for way in ways[start]]
    return ways[-1]


def test_draws_cover_all_segmentations(spark, pieces):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = all_segmentations("a cat", model)
    rows = sample_segmentations(spark.createDataFrame([(1, "a cat")], "doc_id long, text string"), pieces, len(expected) + 5).collect()
    assert {tuple(r.pieces) for r in rows} == set(expected) and len(rows) == len(expected) > 4
    assert abs(sum(math.exp(r.log_prob) for r in rows) - 1) < 1e-9 and all(r.inclusion == 1 for r in rows)


def test_long_words_are_one_lattice(spark, pieces):
    """A piece may lie anywhere in a word of 100 letters (at some places once in 500 draws), and a text without spaces may be long."""
    word = "na" * 50
    docs = spark.createDataFrame([(i, word) for i in range(4000)] + [(-1, "数据处理" * 5000), (-2, "ab" * 20_000)], "doc_id long, text string")
    rows = decode_pieces(sample_segmentations(docs, pieces), pieces).collect()
    assert len(rows) == 2 * docs.count() and all(r.text == {-1: "数据处理" * 5000, -2: "ab" * 20_000}.get(r.doc_id, word) for r in rows)
    across = set()
    for r in (r for r in rows if r.doc_id >= 0):
        end = 0
        for piece in r.pieces:
            start, end = end, end + len(pieces.texts[piece])
            across |= set(range(start + 1, end))
    # Positions 1 to 99 are letters of the word, behind its space.
    assert across >= set(range(2, 99))


def test_empty_table(spark, pieces):
    assert sample_segmentations(spark.createDataFrame([], "doc_id long, text string, draw int"), pieces).count() == 0
