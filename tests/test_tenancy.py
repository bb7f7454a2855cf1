"""The permanent resolver view, proposed mappings and spend alerts on hand-made rows."""

import datetime as dt

import worked_example as wx
from meterline.plans import insights, tenancy
from meterline.session import apply_job_conf
from meterline.sources.tables import Tables, store_in_catalog
from meterline.window import DEFAULT_WINDOW, ReportWindow


def test_another_session_reads_the_resolver_view(spark, small_dir):
    t = Tables(spark, small_dir)
    schema = store_in_catalog(spark, small_dir, ["billing_usage", "list_prices", "tenant_key_mapping"])
    view = tenancy.create_resolver_view(spark, schema, DEFAULT_WINDOW.as_of)
    other = apply_job_conf(spark.newSession())
    resolved = other.table(view)
    columns = [c for c in resolved.columns if c != "usage_end_time"]
    expected = tenancy.publish_resolver(t.usage, t.mapping)
    assert columns == expected.columns
    assert sorted(map(repr, resolved.select(columns).collect())) == sorted(map(repr, expected.collect()))
    plan = tenancy.resolved_tenant_spend(other, schema)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(usage_date" in plan
    # The view shows what its tables hold at the time, and can be replaced.
    before = resolved.count()
    t.usage.limit(1).selectExpr("* except (usage_record_id, usage_date)", "'new' as usage_record_id", "usage_date") \
        .select(spark.table(f"{schema}.billing_usage").columns).write.insertInto(f"{schema}.billing_usage")
    later = apply_job_conf(spark.newSession())
    assert later.table(view).count() > before
    assert later.table(tenancy.create_resolver_view(later, schema)).count() > before


def test_proposed_tenants(spark):
    tag = lambda i, who, value: wx.usage_row(f"u{i}", "SQL", "wh-1", 10, 1, value, who)
    usage = wx.usage(spark, [
        tag(1, "x", "Beta"), tag(2, "x", " beta "), tag(3, "x", "alpha"), tag(4, "x", None), tag(4, "x", None), tag(5, "x", "  "),
        tag(6, "tie", "b"), tag(7, "tie", "A"), tag(8, "none", None), tag(9, None, "a"), tag(10, "p2", "a"), tag(11, "X", "gamma")])
    history = wx.history(spark, [wx.query_row("q1", wx.ts(10), "FAILED", "ALPHA", "x", 1, 1), wx.query_row("q2", wx.ts(10), "FINISHED", "BETA", "x", 1, 1),
                                 wx.query_row("q3", wx.ts(10), "FINISHED", None, None, 1, 1)])
    found = tenancy.suggest_principal_mappings(usage, history, wx.mapping(spark), wx.WINDOW)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("X", "gamma", 1, 1, 0), ("none", None, 0, 0, 1), ("tie", "a", 1, 2, 0), ("x", "beta", 3, 5, 2)]


def test_spikes_count_empty_days(spark):
    start = dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    row = lambda n, quantity: wx.usage_row(f"u{n}", "SQL", "wh-1", 10, quantity, "A", "p1", end=wx.ts(10, 0, day(n)), usage_date=day(n))
    # 1 USD on days 0 and 14; 40 USD too early to be judged; then a spike, a smaller day after it, and one that stays within 1 USD.
    usage = wx.usage(spark, [row(0, 2), row(14, 2), row(28, 10), row(29, 12), row(60, 1.8)])
    found = insights.spend_spikes(usage, wx.prices(spark), ReportWindow(start, day(70), day(71))).orderBy("usage_date").collect()
    # Day 28: mean 2/28, deviation 0.262. Day 29: mean 6/28 with day 28's 5 USD in it, deviation 0.957.
    assert [(r.usage_date, r.workspace_id, r.billing_origin_product, r.cost_usd, round(r.baseline_usd, 4), round(r.excess_usd, 4)) for r in found] == [
        (day(28), "ws-1", "SQL", 5.0, 0.0714, 4.9286), (day(29), "ws-1", "SQL", 6.0, 0.2143, 5.7857)]
    assert insights.spend_spikes(usage, wx.prices(spark), ReportWindow(day(5), day(30), day(31))).count() == 0
