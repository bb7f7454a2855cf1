"""The dashboard's pages: one scan of usage, equal totals, stored by page."""

import datetime as dt
from collections import defaultdict

import pytest

from meterline.__main__ import main
from meterline.plans.dashboard import PAGES, dashboard_pages
from meterline.session import scratch_path
from meterline.sources.tables import Tables


def test_usage_is_scanned_once_and_pages_agree(spark, small_dir):
    t = Tables(spark, small_dir)
    pages = dashboard_pages(t.usage, t.prices)
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # usage and prices
    totals = defaultdict(float)
    for r in pages.collect():
        totals[r.page, r.time_key] += r.cost_usd
    weeks = {week for _, week in totals}
    assert len(weeks) > 10
    for week in weeks:
        assert totals["Cost Overview", week] == pytest.approx(totals["Cost by Tenant", week]) == pytest.approx(totals["Workspace Segmentation", week])
        assert totals["Warehouse Monitoring", week] < totals["Cost Overview", week]


def test_range_grain_and_filters_from_the_command_line(spark, small_dir):
    stored, out = scratch_path(spark, "pages"), scratch_path(spark, "pages-out")
    workspace = Tables(spark, small_dir).usage.where("usage_date between '2025-02-01' and '2025-02-14'").first().workspace_id
    assert main(["dashboard_refresh", small_dir, "--out", out, "--from", "2025-02-01", "--to", "2025-02-14", "--set", "grain=Month",
                 "--set", f"workspace_ids={workspace}", "--set", f"path={stored}"]) == 0
    pages = spark.read.parquet(stored)
    assert pages.count() == spark.read.parquet(out).count() > 0
    assert {r.page for r in pages.select("page").distinct().collect()} <= set(PAGES)
    assert {r.time_key for r in pages.collect()} == {dt.date(2025, 2, 1)}
    assert {r.label for r in pages.where("page = 'Workspace Segmentation'").collect()} == {workspace}
