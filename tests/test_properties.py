"""Property tests on random small inputs built by the test: the split of a
pool never loses or creates money and never goes negative."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from meterline.operators.allocation import allocate_statements, tenant_hour_allocation

HOURS = [dt.datetime(2025, 1, 1, h) for h in range(3)]

pools_st = st.dictionaries(st.tuples(st.sampled_from(["w1", "w2"]), st.sampled_from(HOURS)),
                           st.floats(min_value=0, max_value=1e6, allow_nan=False), min_size=1, max_size=6)
stmts_st = st.lists(st.tuples(st.sampled_from(["w1", "w2"]), st.sampled_from(HOURS),
                              st.integers(min_value=0, max_value=10_000), st.sampled_from(["a", "b", "c"])),
                    min_size=0, max_size=25)


@settings(max_examples=12, deadline=None)
@given(pools=pools_st, stmts=stmts_st)
def test_split_conserves_each_pool(spark, pools, stmts):
    p = spark.createDataFrame([(w, h, c, c / 2) for (w, h), c in pools.items()],
                              "warehouse_id string, usage_hour timestamp, hour_cost_usd double, hour_dbus double")
    s = spark.createDataFrame([(f"s{i}", w, h, ms, t, "QUERY_TAG") for i, (w, h, ms, t) in enumerate(stmts)],
                              "statement_id string, warehouse_id string, query_start_hour timestamp, "
                              "compute_ms long, tenant_key string, tenant_resolution_method string")
    per_stmt = allocate_statements(s, p).collect()
    assert all(r.query_attributed_dollars_estimation >= 0 for r in per_stmt)
    weights = {}
    for w, h, ms, _ in stmts:
        weights[(w, h)] = weights.get((w, h), 0) + ms
    got = {}
    for r in per_stmt:
        k = (r.warehouse_id, r.query_start_hour)
        got[k] = got.get(k, 0.0) + r.query_attributed_dollars_estimation
    for k, cost in pools.items():
        if weights.get(k, 0) > 0:
            assert abs(got[k] - cost) <= 1e-9 * max(1.0, cost)
        elif k in weights:
            assert got[k] == 0.0
        else:
            assert k not in got
    by_tenant = tenant_hour_allocation(s, p).groupBy("warehouse_id", "query_hour").agg(
        F.sum("allocated_cost_usd").alias("a")).collect()
    for r in by_tenant:
        assert abs(r.a - pools[(r.warehouse_id, r.query_hour)]) <= 1e-9 * max(1.0, r.a)
