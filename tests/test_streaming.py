"""Streaming jobs over files the test lands in arrival order: redelivered
records are priced once, late records update their hour, and a restart from
the checkpoint neither loses nor repeats rows.  Rows are made up."""

import datetime as dt

import pytest

from meterline.session import scratch_path
from meterline.streaming import usage_streams
import worked_example as wx


def land(spark, rows, folder):
    wx.usage(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_priced_stream_dedups_and_survives_restart(spark):
    base = scratch_path(spark, "test-stream-priced")
    land(spark, [wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1"),
                 wx.usage_row("u2", "SQL", "wh-1", 11, 8, None, "p2")], f"{base}/in")
    prices = wx.prices(spark)

    def run():
        stream = usage_streams.read_usage_stream(spark, f"{base}/in")
        q = usage_streams.start_priced_usage(usage_streams.priced_usage_stream(stream, prices, wx.WINDOW),
                                             f"{base}/sink", f"{base}/ckpt")
        q.awaitTermination()

    run()
    # u1 is delivered again, late, next to a new record; the restarted query
    # must emit only u3.
    land(spark, [wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1"),
                 wx.usage_row("u3", "SQL", "wh-1", 12, 4, None, "p3")], f"{base}/in")
    run()
    out = {r.usage_record_id: r.cost_usd for r in spark.read.parquet(f"{base}/sink").collect()}
    assert out == {"u1": pytest.approx(10.0), "u2": pytest.approx(4.0), "u3": pytest.approx(2.0)}
    assert spark.read.parquet(f"{base}/sink").count() == 3


def test_checkpoints_take_changes_only(spark, tmp_path):
    land(spark, [wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1")], str(tmp_path / "in"))
    stream = usage_streams.read_usage_stream(spark, str(tmp_path / "in"))
    usage_streams.start_priced_usage(usage_streams.priced_usage_stream(stream, wx.prices(spark), wx.WINDOW),
                                     str(tmp_path / "sink"), str(tmp_path / "ckpt")).awaitTermination()
    assert list((tmp_path / "ckpt" / "state").rglob("*.changelog")) and not list((tmp_path / "ckpt" / "state").rglob("*.sst"))


def test_hour_pools_take_late_records(spark):
    base = scratch_path(spark, "test-stream-pools")
    land(spark, [wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1")], f"{base}/in")
    prices = wx.prices(spark)

    def run():
        stream = usage_streams.read_usage_stream(spark, f"{base}/in")
        pools = usage_streams.warehouse_hour_cost_stream(stream, prices, wx.WINDOW)
        usage_streams.start_warehouse_hour_cost(pools, f"{base}/log", f"{base}/ckpt").awaitTermination()

    run()
    land(spark, [wx.usage_row("u9", "SQL", "wh-1", 10, 2, None, "p1",
                              end=dt.datetime(2024, 1, 10, 10, 0)),
                 wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1")], f"{base}/in")
    run()
    got = {r.usage_hour.hour: r.hour_cost_usd for r in usage_streams.latest_pools(spark, f"{base}/log").collect()}
    assert got == {10: pytest.approx(11.0)}


def test_allocator_revises_shares_when_late_statements_arrive(spark):
    base = scratch_path(spark, "test-stream-alloc")
    land(spark, [wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1")], f"{base}/usage")
    wx.history(spark, [wx.query_row("q1", wx.ts(10, 5), "FINISHED", "A", "p1", 600, 100)]) \
        .coalesce(1).write.mode("append").parquet(f"{base}/history")
    alloc = usage_streams.QueryCostAllocator(spark, wx.prices(spark), f"{base}/state", wx.WINDOW)

    def run():
        return {r.statement_id: r.query_attributed_dollars_estimation for r in alloc.run_available(
            usage_streams.read_usage_stream(spark, f"{base}/usage"),
            usage_streams.read_history_stream(spark, f"{base}/history")).collect()}

    assert run() == {"q1": pytest.approx(10.0)}
    # A statement of the same hour arrives late: both shares are revised.
    wx.history(spark, [wx.query_row("q2", wx.ts(10, 20), "FINISHED", None, "p2", 200, 100)]) \
        .coalesce(1).write.mode("append").parquet(f"{base}/history")
    assert run() == {"q1": pytest.approx(7.5), "q2": pytest.approx(2.5)}


def test_allocator_adds_rows_without_rewriting_stored_ones(spark):
    base = scratch_path(spark, "test-stream-stores")
    alloc = usage_streams.QueryCostAllocator(spark, wx.prices(spark), f"{base}/state", wx.WINDOW)
    stored = []
    for n, minute in enumerate((5, 20)):
        land(spark, [wx.usage_row("u1", "SQL", "wh-1", 10, 20, "A", "p1")], f"{base}/usage")
        wx.history(spark, [wx.query_row(f"q{n}", wx.ts(10, minute), "FINISHED", "A", "p1", 600, 100)]) \
            .coalesce(1).write.mode("append").parquet(f"{base}/history")
        costs = alloc.run_available(usage_streams.read_usage_stream(spark, f"{base}/usage"),
                                    usage_streams.read_history_stream(spark, f"{base}/history"))
        stored.append({f for p in (alloc.usage_path, alloc.history_path) for f in spark.read.parquet(p).inputFiles()})
    assert stored[0] < stored[1]
    # The record that came twice is billed once.
    assert sum(r.query_attributed_dollars_estimation for r in costs.collect()) == pytest.approx(10.0)
