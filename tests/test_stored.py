"""Stored per-statement costs: an interrupted incremental refresh and a
repeated merge both end equal to a full recompute."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators.common import materialize
from meterline.session import scratch_path
from meterline.sources import ingest
from meterline.sources.tables import SchemaMismatch, Tables


def as_map(df):
    return {r.statement_id: (r.query_start_hour, r.query_attributed_dollars_estimation,
                             r.query_attributed_dbus_estimation) for r in df.collect()}


def assert_same(a, b):
    assert a.keys() == b.keys() and a
    for k in a:
        assert a[k][0] == b[k][0]
        assert a[k][1] == pytest.approx(b[k][1], rel=1e-9, abs=1e-12)
        assert a[k][2] == pytest.approx(b[k][2], rel=1e-9, abs=1e-12)


@pytest.fixture(scope="module")
def t(spark, small_dir):
    return Tables(spark, small_dir)


def test_ingest_quarantines_and_reruns_identically(spark, small_dir):
    base = scratch_path(spark, "test-ingest")
    src = f"{small_dir}/billing_usage.parquet"
    a = ingest.ingest_billing_usage(spark, src, f"{base}/t", f"{base}/q")
    n1, ids = a.count(), a.select("usage_record_id").distinct().count()
    b = ingest.ingest_billing_usage(spark, src, f"{base}/t", f"{base}/q")
    assert b.count() == n1 == ids
    assert b.columns[0] == "usage_record_id" and b.schema["usage_quantity"].dataType.simpleString() == "decimal(18,6)"


def test_ingest_rejects_a_file_with_other_types(spark):
    base = scratch_path(spark, "test-ingest-bad")
    spark.createDataFrame([("r1", 1.5)], "usage_record_id string, usage_quantity double") \
        .write.parquet(f"{base}/src")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_billing_usage(spark, f"{base}/src", f"{base}/t", f"{base}/q")


def test_reports_on_ingested_tables_skip_dedup_and_agree(spark, small_dir, t):
    from meterline.plans import reports
    base = scratch_path(spark, "test-clean")
    ingest.ingest_billing_usage(spark, f"{small_dir}/billing_usage.parquet", f"{base}/u", f"{base}/qu")
    ingest.ingest_query_history(spark, f"{small_dir}/query_history.parquet", f"{base}/h", f"{base}/qh")
    u, h = ingest.clean_usage(spark, f"{base}/u"), ingest.clean_statements(spark, f"{base}/h")
    clean = reports.cost_per_query(u, t.prices, h)
    raw = reports.cost_per_query(t.usage, t.prices, t.history)

    def aggregates(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [")
    # Only the hour pools and hour totals remain; the three de-duplications are gone.
    assert aggregates(clean) == 2 and aggregates(raw) == 5
    a = {r.statement_id: r.query_attributed_dollars_estimation for r in clean.collect()}
    b = {r.statement_id: r.query_attributed_dollars_estimation
         for r in reports.cost_per_query(t.usage, t.prices, t.history).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(b[k])) for k in a)


def test_quarantine_and_mixed_types(spark):
    import worked_example as wx
    base = scratch_path(spark, "test-bad-rows")
    good = wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1")
    bad = [(None, *good[1:]), wx.usage_row("u2", "SQL", "wh-1", 10, 1, "A", "p1", start=wx.ts(12))]
    wx.usage(spark, [good, *bad]).write.parquet(f"{base}/src")
    for _ in range(2):
        assert ingest.ingest_billing_usage(spark, f"{base}/src", f"{base}/t", f"{base}/q").count() == 1
    assert sorted(r.reason for r in spark.read.parquet(f"{base}/q").collect()) == ["null usage_record_id", "usage_end_time before usage_start_time"]
    wx.usage(spark, [good]).withColumn("usage_quantity", F.lit(1)).write.mode("append").parquet(f"{base}/src")
    with pytest.raises(Exception, match="(?i)merge|type"):
        ingest.ingest_billing_usage(spark, f"{base}/src", f"{base}/fresh", f"{base}/q")
    with pytest.raises(SchemaMismatch, match="usage_quantity"):  # only the file that came later is read
        ingest.ingest_billing_usage(spark, f"{base}/src", f"{base}/t", f"{base}/q")


def test_a_later_load_reads_new_files_and_rewrites_their_days(spark):
    import worked_example as wx
    base = scratch_path(spark, "test-ledger")
    src, target = f"{base}/src dir", f"{base}/t"
    day = dt.date(2024, 1, 12)
    first = [wx.query_row("q1", wx.ts(10, 5), "FINISHED", "A", "p1", 6, 1), wx.query_row("q2", wx.ts(9, 0, day), "FINISHED", "A", "p1", 6, 1)]
    wx.history(spark, first).coalesce(1).write.parquet(src)
    assert ingest.load_statements(spark, src, target, f"{base}/q") == [wx.DAY, day]
    before = set(spark.read.parquet(target).inputFiles())
    assert ingest.load_statements(spark, src, target, f"{base}/q") == [] and ingest.new_files(spark, src, target) == []
    wx.history(spark, [first[0], wx.query_row("q3", wx.ts(11, 0), "FAILED", None, "p1", 6, 1)]).coalesce(1).write.mode("append").parquet(src)
    assert len(ingest.new_files(spark, src, target)) == 1
    assert ingest.load_statements(spark, src, target, f"{base}/q") == [wx.DAY]
    table = ingest.clean_statements(spark, target)
    assert sorted(r.statement_id for r in table.collect()) == ["q1", "q2", "q3"]
    kept = before & set(table.inputFiles())
    assert len(kept) == 1 and f"start_date={day}" in kept.pop()


def test_date_ranges_skip_day_partitions(spark, small_dir, t):
    from meterline.operators.allocation import warehouse_statements
    base = scratch_path(spark, "test-pruning")
    ingest.load_statements(spark, f"{small_dir}/query_history.parquet", f"{base}/h", f"{base}/q")
    day = dt.date(2025, 2, 3)
    found = warehouse_statements(ingest.clean_statements(spark, f"{base}/h"), day, day)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_date" in plan and "start_date" not in found.columns
    assert found.count() == warehouse_statements(t.history, day, day).count() > 0
