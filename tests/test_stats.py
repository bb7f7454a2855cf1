"""Distributed statistics and ranking against brute-force answers on rows
the test builds (including nulls and ties)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.operators.ranking import global_row_number, rank_groups
from meterline.operators.stats import exact_percentiles, hour_runs


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(7)
    data = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 2, "c": 501}[g]
        data += [(g, rng.choice([None, rng.randint(0, 50), rng.randint(0, 10_000)])) for _ in range(n)]
    data.append(("d", None))
    df = spark.createDataFrame(data, "g string, v long")
    got = {r.g: (r.p50, r.p95) for r in exact_percentiles(df, "g", "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in ("a", "b", "c"):
        vals = [v for k, v in data if k == g and v is not None]
        if not vals:
            assert g not in got or got[g] == (None, None)
            continue
        assert got[g][0] == pytest.approx(np.percentile(vals, 50))
        assert got[g][1] == pytest.approx(np.percentile(vals, 95))
    assert "d" not in got


def test_global_row_number_matches_sorted_order(spark):
    rng = random.Random(3)
    data = [(f"k{i:04d}", float(rng.randint(0, 40))) for i in range(2000)]
    df = spark.createDataFrame(data, "k string, v double").repartition(7)
    ranked = global_row_number(df, [F.desc("v"), F.asc("k")], "rk").collect()
    expected = sorted(data, key=lambda r: (-r[1], r[0]))
    assert sorted((r.rk, r.k) for r in ranked) == [(i + 1, k) for i, (k, _) in enumerate(expected)]


def test_rank_groups_small_and_all_agree(spark):
    data = [("x", 3.0), ("y", 5.0), ("x", 2.0), ("z", 5.0), ("w", 1.0)]
    df = spark.createDataFrame(data, "k string, v double")
    top2 = sorted((r.cost_rank, r.k) for r in rank_groups(df, "k", "v", 2).collect())
    every = sorted((r.cost_rank, r.k) for r in rank_groups(df, "k", "v", "ALL").collect())
    assert top2 == [(1, "x"), (2, "y")]
    assert every == [(1, "x"), (2, "y"), (3, "z"), (4, "w")]


def test_hour_runs(spark):
    import datetime as dt
    h = [dt.datetime(2025, 1, 1, x) for x in (1, 2, 3, 5, 6, 9)]
    df = spark.createDataFrame([("w", x) for x in h], "w string, h timestamp")
    starts = sorted({r.run_start.hour for r in hour_runs(df, "w", "h").collect()})
    assert starts == [1, 5, 9]


def test_peak_concurrency_matches_brute_force(spark):
    import datetime as dt
    from collections import defaultdict
    from meterline.operators.stats import peak_concurrency
    rng, zero = random.Random(11), dt.datetime(2025, 1, 1)
    at = lambda minutes: zero + dt.timedelta(minutes=minutes)
    # One warehouse has most of the statements; many start, end and meet on full hours or at midnight.
    rows = []
    for i in range(1500):
        start = rng.choice([rng.randint(0, 4000), 60 * rng.randint(0, 70), 1440 * rng.randint(0, 2)])
        rows.append((rng.choice("aaaaab"), at(start), at(start + rng.choice([-5, 0, 1, 30, 60, 1440, 4000, rng.randint(0, 200)]))))
    rows.append(("c", at(100), at(100 + 5 * 1440)))
    expected = {}
    opened, moments = defaultdict(int), defaultdict(set)
    for g, s, e in rows:
        day = dt.datetime(s.year, s.month, s.day)
        while day < e and e > s:
            opened[g, day.date()] += 1
            moments[g, day.date()].add(max(s, day))
            day += dt.timedelta(days=1)
    for (g, day), starts in moments.items():
        level, first = min((-sum(h == g and s <= m < e for h, s, e in rows), m) for m in starts)
        expected[g, day] = (-level, first, opened[g, day])
    found = peak_concurrency(spark.createDataFrame(rows, "g string, s timestamp, e timestamp").repartition(5), "g", "s", "e").collect()
    assert {(r.g, r.day): (r.peak, r.peak_at, r.touching) for r in found} == expected and len(found) == len(expected)
