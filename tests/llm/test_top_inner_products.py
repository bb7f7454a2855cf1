import math
import random

from meterline.llm.top_inner_products import top_inner_products


def brute_force(rows, k, every):
    rows = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in rows:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(rng.choice([0, 0.5]), 0.4) for _ in range(8)]) for i in range(700)]
    rows += [(1000 + i, [0.5] * 8) for i in range(60)]  # ties
    rows += [(2000, None), (2050, [None] * 8), (2100, [math.nan] * 8), (2150, [math.inf] + [0.0] * 7), (None, [1.0] * 8), rows[0], rows[3]]
    rows += [(3000, [2e6] * 8), (3001, [0.5, -0.5])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    found = top_inner_products(df, 5, 50)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 5, 50)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [1.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_inner_products(df).orderBy("rank").collect()] == [(0, 1, 1, 65536), (0, 2, 2, -65536)]
    rows = [(0, [1.0, 0.5, -1.0]), (1, [1.0, 2.0, 0.0]), (2, [-1.0, 0.0, 3.0])]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 5, 50)
    assert top_inner_products(df.where("vec_id = 0")).count() == 0
    assert top_inner_products(df.limit(0)).count() == 0
