import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.whitening import cross_products, fit_whitening, whitening_report

KIND = "vec_id long, embedding array<double>, n int"


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 200), st.integers(1, 9), st.integers(0, 40), st.integers(0, 2**32))
def test_cross_products_are_exact(rows, width, power, seed):
    x = np.random.default_rng(seed).integers(-(2**power), 2**power + 1, (rows, width))
    full = np.column_stack((np.ones(rows, dtype=np.int64), x)).astype(object)
    assert (cross_products(x) == full.T.dot(full)).all()


def test_matches_a_plain_computation(spark):
    rng = random.Random(3)
    rows = []
    for i in range(5000):
        a, b = rng.gauss(0, 1), rng.gauss(0, 0.4)
        rows.append((i, [a + b, a - 2 * b, rng.gauss(0.3, 0.1), b + rng.gauss(0, 0.2)], 0))
    rows += [(7000, rows[0][1], 1), rows[0], (None, [1.0, 1.0], 1)]
    odd = [(8000, None, 1), (8001, [None, 0.0, 0.0, 0.0], 1), (8002, [math.nan] * 4, 1), (8003, [math.inf] * 4, 1)]
    found = whitening_report(spark.createDataFrame(rows + odd, KIND).repartition(7), components=3).toPandas()

    x = np.array([[math.floor(64 * c) + 1000000 for c in (v + [0.0] * 4)[:4]] for _, v, _ in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(((n * x.T.dot(x) - np.outer(sums, sums)) / n**2).astype(float))
    white = ((n * x - sums) / n).astype(float) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(found) == 3 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    by_key = {(-1 if math.isnan(r.vec_id) else int(r.vec_id), r.component): r for r in found.itertuples()}
    for (i, _, _), own, d in zip(rows, white, deviation, strict=True):
        for c in range(3):
            r = by_key[-1 if i is None else i, c + 1]
            assert r.deviation == d == int(r.exact_deviation)
            assert abs(r.whitened) == pytest.approx(abs(own[c]), abs=1e-9)
            assert r.explained == pytest.approx(values[::-1][c] / values.sum())
    pivot = found[found.vec_id.notna()].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert np.abs(np.cov(pivot.T, bias=True) - np.eye(3)).max() < 0.01


def test_nothing_varies_or_nothing_is_there(spark):
    same = whitening_report(spark.createDataFrame([(1, [0.5, 0.5], 0), (2, [0.5, 0.5], 0)], KIND)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in same) == [(i, c, 2, 0, None, 0.0) for i in (1, 2) for c in (1, 2)]
    nothing = spark.createDataFrame([(1, None, 0)], KIND)
    assert fit_whitening(nothing) is None and whitening_report(nothing).count() == 0
    assert whitening_report(spark.createDataFrame([(1, [], 0)], KIND)).count() == 0


def test_large_components(spark):
    rows = [(1, [1e300, 1.0], 0), (2, [-1e300, 2.0], 0), (3, [0.0, 3.0], 0)]
    found = whitening_report(spark.createDataFrame(rows, KIND)).where("component = 1").orderBy("vec_id").collect()
    assert found[0].deviation is None and int(found[0].exact_deviation) == (3 * 2**40) ** 2 + (3 * 64 - 384) ** 2
    assert abs(found[0].whitened) == pytest.approx(math.sqrt(1.5))
