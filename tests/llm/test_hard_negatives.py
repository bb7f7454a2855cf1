import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.hard_negatives import bit_planes, highest, mine_hard_negatives, subset_sums, table_scores


def brute_force(rows, every=100):
    rows = {i: (l, [math.floor(256 * x) for x in v]) for i, v, l in rows
            if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, vector) in rows.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fits[:10])]
    return sorted(out)


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 40), st.integers(1, 19), st.integers(1, 30), st.integers(0, 2**32))
def test_table_scores_are_inner_products(anchors, width, power, seed):
    rng = np.random.default_rng(seed)
    a, c = (rng.integers(-(2**power), 2**power, (n, width)) for n in (anchors, 50))
    assert (table_scores(subset_sums(a, power + 1), bit_planes(c, power + 1)) == a @ c.T).all()


def test_highest_prefers_first_of_equal_scores():
    none = np.iinfo(np.int64).min
    rows, columns = highest(np.array([[3, 5, 3, 3, 1], [none, 2, none, none, none]]), 3)
    assert list(zip(rows.tolist(), columns.tolist())) == [(0, 0), (0, 1), (0, 2), (1, 1)]


def test_matches_brute_force(spark):
    rng = random.Random(5)
    centre = [[rng.gauss(0, 0.4) for _ in range(12)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centre[i % 4]], rng.choice([0, 1, 2])) for i in range(900)]
    rows += [(1000 + i, [0.5] * 12, i % 2) for i in range(220)]  # ties, for two anchors too
    rows += [(2000, None, 1), (2100, [0.1] * 12, None), (2200, [None] * 12, 1), (2300, [math.nan] * 12, 1), (2400, [-math.inf] + [0.0] * 11, 1),
             (None, [1.0] * 12, 1), (2500, [0.5, -0.5], 0), (2600, [], 2), (2700, [3e4] * 12, 7), rows[0], rows[100]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    found = mine_hard_negatives(df)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_force(rows)
    assert len(expected) > 300 and sorted(tuple(r) for r in found.collect()) == expected


def test_few_rows_and_huge_components(spark):
    kind = "vec_id long, embedding array<double>, label int"
    assert mine_hard_negatives(spark.createDataFrame([], kind)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, [1.0], 1)], kind)).count() == 0
    rows = [(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2)]
    assert [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, kind)).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    mine_hard_negatives(spark.createDataFrame([*rows, (3, [1e300], 1), (100, [-1e300], 2)], kind)).count()
