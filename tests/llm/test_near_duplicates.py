import random
import re

import pytest

from meterline.llm.components import connected_components
from meterline.llm.near_duplicates import drop_near_duplicates, near_duplicates
from meterline.llm.store import materialize


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Component of every row by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                root[max(find(i), find(j))] = min(find(i), find(j))
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((rows[i][0], len(sets[i]), least[find(i)]) for i in range(len(rows)))


def made_up_rows():
    """Random words: unique texts, groups of edited copies of several sizes,
    texts that share a long passage, and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows, doc_id = [], 1000
    passage = text(120)
    for copies, edits in [(1, 0)] * 60 + [(2, 2), (2, 3), (3, 2), (5, 3), (12, 2), (150, 2), (40, 4)]:
        base = text(rng.choice([80, 100, 140]))
        for _ in range(copies):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((doc_id, " ".join(words)))
            doc_id -= 1
    rows += [(2000 + i, " ".join(text(60) + passage + text(60))) for i in range(60)]
    rows += [(3000, None), (3001, ""), (3002, " \t\n"), (3003, "one two"), (3004, "ONE  two"), (3005, "É"), (3006, "é"),
             (3007, "one two three four five"), (3008, "One two\nthree four five")]
    return rows


def test_components_match_brute_force(spark):
    rows = made_up_rows()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_borders_between_partitions_lose_no_link(spark):
    """With so many partitions that most neighbours lie on either side of a border."""
    rng, rows = random.Random(8), []
    for i in range(100):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        rows.append((2 * i, " ".join(words)))
        words[60] = "other"
        rows.append((2 * i + 1, " ".join(words)))
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(200)}


def test_one_row_of_each_component_stays(spark):
    a, b, c = ("a b c d e f", "g h i j k l", "m n o p q r")
    rows = [(1, a), (1, b), (1, a), (2, a), (None, b), (None, c), (None, c), (5, None), (6, ""), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(1, a), (1, b), (None, c), (5, None), (6, ""), (None, None)]))


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, node string, signature int, kept boolean"
    empty = spark.createDataFrame([], schema)
    assert near_duplicates(empty).count() == 0
    rows = [(1, "a b c d e f", "x", 1, None), (1, "a b c d e f", "x", 1, None), (None, "a b c d e f", None, 2, True), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert drop_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("links,expected", [
    ([], {}),
    ([(1, 2), (2, 3), (3, 4), (9, 8), (5, 5)], {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8}),
    ([(i, i + 1) for i in range(40)], {i: 0 for i in range(41)}),
])
def test_connected_components(spark, links, expected):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def test_no_link_is_lost_in_a_crowded_region(spark):
    """Many texts that share most words, yet are linked with few others."""
    rng = random.Random(11)
    base = [f"b{i}" for i in range(100)]
    rows = []
    for doc_id in range(240):
        words = list(base)
        for at in rng.sample(range(0, 100, 5), rng.choice([2, 3, 4])):
            words[at] = f"x{rng.randrange(40)}"
        rows.append((doc_id, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(rows)


def test_no_table_is_gathered_for_a_broadcast(spark, monkeypatch):
    plans = []

    def planned(df, name="step"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr("meterline.llm.near_duplicates.materialize", planned)
    monkeypatch.setattr("meterline.llm.components.materialize", planned)
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    planned(near_duplicates(docs), "found")
    planned(drop_near_duplicates(docs), "kept")
    assert sum("SortMergeJoin" in p for p in plans) > 20 and not [p for p in plans if "Broadcast" in p]


def test_components_in_a_crowded_region_make_few_candidates(spark, monkeypatch):
    """Made-up copies of one text with one word changed: those changed at different
    places share nearly enough, but are not linked."""
    base = [f"b{i}" for i in range(60)]
    rows = [(i, " ".join(base[: 6 * (i % 9) + 5] + [f"x{i}"] + base[6 * (i % 9) + 6 :])) for i in range(200)]
    candidates = []

    def counted(df, name="step"):
        written = materialize(df, name)
        if name == "candidates":
            candidates.append(written.count())
        return written

    monkeypatch.setattr("meterline.llm.near_duplicates.materialize", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(rows)
    assert sum(candidates) < 10 * len(rows), candidates
