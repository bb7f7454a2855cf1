"""Approximate answers checked against brute force on the real tables."""

import duckdb

from meterline.plans import insights
from meterline.sources.tables import Tables


def test_duration_quantiles_within_one_percent_of_rank(spark, sf_dir):
    got = {r.warehouse_id: r for r in insights.warehouse_duration_quantiles_approx(Tables(spark, sf_dir).history).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT compute.warehouse_id AS w, total_duration_ms AS d
        FROM read_parquet('{sf_dir}/query_history.parquet')
        WHERE compute.warehouse_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY statement_id) = 1""").fetchall()
    by_wh = {}
    for w, d in rows:
        by_wh.setdefault(w, []).append(d)
    assert set(got) == set(by_wh)
    for w, vals in by_wh.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[w].p50_ms), (0.9, got[w].p90_ms), (0.99, got[w].p99_ms)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (w, q, v, lo, hi, n)


def test_distinct_principals_within_five_percent(spark, sf_dir):
    got = {(r.tenant, r.month): r.approx_principals
           for r in insights.approx_distinct_principals_per_tenant(Tables(spark, sf_dir).usage).collect()}
    con = duckdb.connect()
    exact = dict(((t, m), c) for t, m, c in con.execute(f"""
        SELECT custom_tags['tenant'] AS t, CAST(date_trunc('month', usage_date) AS DATE) AS m,
               count(DISTINCT identity_metadata.run_as) AS c
        FROM read_parquet('{sf_dir}/billing_usage.parquet')
        WHERE custom_tags['tenant'] IS NOT NULL AND identity_metadata.run_as IS NOT NULL
        GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    close = sum(1 for k in exact if abs(got[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)
