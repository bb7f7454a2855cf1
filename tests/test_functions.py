"""Column expressions on rows the test builds, including nulls and odd values."""

import datetime as dt

from pyspark.sql import functions as F

from meterline.functions import columns as C


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_time_keys(spark):
    d = [(dt.date(2024, 5, 16),)]  # a Thursday in Q2
    s = "d date"
    assert one(spark, C.time_key("d", "Week"), d, s) == [dt.date(2024, 5, 13)]
    assert one(spark, C.time_key("d", "Month"), d, s) == [dt.date(2024, 5, 1)]
    assert one(spark, C.time_key("d", "Quarter"), d, s) == [dt.date(2024, 4, 1)]
    assert one(spark, C.time_key("d", "Year"), d, s) == [dt.date(2024, 1, 1)]
    assert one(spark, C.time_key("d", "Fortnight"), d, s) == [dt.date(2024, 5, 16)]
    ts = [(dt.datetime(2024, 5, 16, 13, 45),)]
    assert one(spark, C.time_agg_key("t", "HOUR"), ts, "t timestamp") == ["2024-05-16 13:00:00"]
    assert one(spark, C.time_agg_key("t", "DAY"), ts, "t timestamp") == ["2024-05-16"]


def test_node_count_is_case_sensitive_with_default(spark):
    data = [("Small",), ("small",), ("Custom",), ("4X-Large",), (None,)]
    assert one(spark, C.node_count("s"), data, "s string") == [5, 3, 3, 259, 3]


def test_query_source_precedence(spark):
    schema = "qs struct<job_info:struct<job_id:string>,dashboard_id:string,notebook_id:string," \
             "genie_space_id:string,alert_id:string,sql_query_id:string>"
    data = [(((None,), "d1", "n1", None, None, None),), (((None,), None, None, None, None, None),),
            ((("j1",), None, None, None, "a1", None),)]
    df = spark.createDataFrame(data, schema).withColumnRenamed("qs", "query_source")
    t, i = C.query_source()
    assert [tuple(r) for r in df.select(t, i).collect()] == [("DASHBOARD", "d1"), ("DIRECT", None), ("JOB", "j1")]


def test_multi_select(spark):
    data = [("a",), ("b",), (None,)]
    assert one(spark, C.multi_select("v", ["ALL"]), data, "v string") == [True, True, True]
    assert one(spark, C.multi_select("v", None), data, "v string") == [True, True, True]
    assert one(spark, C.multi_select("v", ["a"]), data, "v string") == [True, False, False]
    assert one(spark, C.multi_select("v", []), data, "v string") == [False, False, False]


def test_labels_and_weights(spark):
    assert one(spark, C.warehouse_label("n", "i"), [("Shared", "w1"), (None, "w2")], "n string, i string") == \
        ["Shared (id:w1)", None]
    assert one(spark, C.cost_model_label("t"), [("PRO_SERVERLESS",), ("CLASSIC",), (None,)], "t string") == \
        ["Serverless (no idle VM cost)", "Classic/Pro (idle VM cost accrues)", "Classic/Pro (idle VM cost accrues)"]
    w = spark.createDataFrame([(0, 5), (None, 7), (None, None)],
                              "total_task_duration_ms long, execution_duration_ms long")
    assert [r[0] for r in w.select(C.compute_ms()).collect()] == [0, 7, 0]


def test_tag_tiers(spark):
    data = [({"tenant": ""}, "p"), ({"Tenant": "x"}, "p"), (None, None), ({}, "q")]
    df = spark.createDataFrame(data, "custom_tags map<string,string>, run_as string") \
        .withColumn("identity_metadata", F.struct(F.col("run_as").alias("run_as")))
    got = [r[0] for r in df.select(C.attribution_tier()).collect()]
    assert got == ["TAG", "IDENTITY_FALLBACK", "UNATTRIBUTABLE", "IDENTITY_FALLBACK"]
    assert [r[0] for r in df.select(C.tag_tenant()).collect()] == ["", "Untagged", "Untagged", "Untagged"]
