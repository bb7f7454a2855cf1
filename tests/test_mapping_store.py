"""The mapping table: creation, validated idempotent appends, overlaps and
type-2 reassignments.  Principals and tenants are made up for the test."""

import datetime as dt

from meterline.plans.tenancy import mapping_overlaps
from meterline.session import scratch_path
from meterline.sources import mapping_store
from meterline.sources.schemas import MAPPING_CHANGES, TENANT_KEY_MAPPING
from meterline.window import ReportWindow

D = dt.date
AS_OF = ReportWindow(D(2025, 1, 1), D(2025, 3, 31), D(2025, 4, 1))


def rows(spark, data):
    return spark.createDataFrame(data, TENANT_KEY_MAPPING.__class__(
        [f.__class__(f.name, f.dataType, True) for f in TENANT_KEY_MAPPING.fields]))


def test_append_validates_and_is_idempotent(spark):
    cand = rows(spark, [
        ("alice", "USER", "t1", "T1", D(2024, 1, 1), None, None),
        ("alice", "USER", "t1", "T1", D(2024, 1, 1), None, None),          # exact repeat, kept once
        ("bob", "USER", "t2", None, D(2024, 1, 1), D(2024, 6, 1), None),
        ("bob", "USER", "t3", None, D(2024, 6, 1), None, "moved"),         # touches, does not overlap
        ("carol", "USER", "t1", None, D(2024, 1, 1), None, None),
        ("carol", "USER", "t4", None, D(2024, 3, 1), None, None),           # overlaps: both rejected
        ("dave", "USER", "t1", None, D(2024, 5, 1), D(2024, 5, 1), None),   # empty period
        ("erin", None, "t1", None, D(2024, 5, 1), None, None),              # missing type
    ])
    base = scratch_path(spark, "mapping-test")
    table, quarantine = f"{base}/table", f"{base}/quarantine"
    first = mapping_store.append_mappings(spark, cand, table, quarantine)
    second = mapping_store.append_mappings(spark, cand, table, quarantine)
    got = sorted((r.principal_name, r.tenant_id) for r in first.collect())
    assert got == [("alice", "t1"), ("bob", "t2"), ("bob", "t3")]
    assert sorted((r.principal_name, r.tenant_id) for r in second.collect()) == got
    reasons = {r.principal_name: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons["carol"].startswith("overlapping")
    assert reasons["dave"].startswith("effective_to")
    assert reasons["erin"].startswith("missing")


def test_overlaps_and_future_rows(spark):
    m = rows(spark, [
        ("p1", "USER", "a", None, D(2024, 1, 1), None, None),
        ("p1", "USER", "b", None, D(2024, 6, 1), None, None),
        ("p2", "USER", "a", None, D(2025, 6, 1), None, "starts later"),
        ("p3", "USER", "a", None, D(2024, 1, 1), D(2024, 6, 1), None),
        ("p3", "USER", "b", None, D(2024, 6, 1), None, None),
        ("p3", "USER", "b", None, D(2024, 6, 1), None, None),
    ])
    got = {r.principal_name: (r.active_rows, r.overlapping, r.future) for r in mapping_overlaps(m, AS_OF).collect()}
    assert got == {"p1": (2, True, False), "p2": (1, False, True)}


def test_reassignment_closes_open_row_and_skips_no_ops(spark):
    m = rows(spark, [
        ("p1", "USER", "a", "A", D(2024, 1, 1), None, None),
        ("p2", "USER", "a", "A", D(2024, 1, 1), D(2024, 3, 1), "old"),
        ("p2", "USER", "b", "B", D(2024, 3, 1), None, None),
    ])
    ch = spark.createDataFrame([
        ("r1", "p1", "USER", "c", "C", D(2025, 2, 1), "admin", dt.datetime(2025, 1, 20)),
        ("r2", "p1", "USER", "c", "C", D(2025, 2, 1), "admin", dt.datetime(2025, 1, 21)),  # same request again
        ("r3", "p2", "USER", "b", "B", D(2025, 2, 1), "admin", dt.datetime(2025, 1, 20)),  # keeps tenant
        ("r4", "p9", "USER", "z", None, D(2025, 2, 1), "admin", dt.datetime(2025, 1, 20)),  # new principal
    ], MAPPING_CHANGES)
    out = sorted((r.principal_name, r.tenant_id, r.effective_from, r.effective_to)
                 for r in mapping_store.reassign_principals(m, ch).collect())
    assert out == [
        ("p1", "a", D(2024, 1, 1), D(2025, 2, 1)),
        ("p1", "c", D(2025, 2, 1), None),
        ("p2", "a", D(2024, 1, 1), D(2024, 3, 1)),
        ("p2", "b", D(2024, 3, 1), None),
        ("p9", "z", D(2025, 2, 1), None),
    ]


def test_name_mismatches_found_after_trim_and_case(spark):
    from meterline.plans.tenancy import mapping_name_mismatches
    import worked_example as wx
    u = wx.usage(spark, [wx.usage_row("u1", "SQL", "wh-1", 10, 2, None, "ana@x.example"),
                         wx.usage_row("u2", "SQL", "wh-1", 11, 2, None, "ana@x.example"),
                         wx.usage_row("u3", "SQL", "wh-1", 12, 2, None, "bo@x.example")])
    m = rows(spark, [("Ana@x.example ", "USER", "t1", None, D(2024, 1, 1), None, None),
                     ("bo@x.example", "USER", "t2", None, D(2024, 1, 1), None, None)])
    got = [(r.principal_name, r.run_as, r.usage_records) for r in mapping_name_mismatches(u, m).collect()]
    assert got == [("Ana@x.example ", "ana@x.example", 2)]


def test_one_row_stays_open_for_each_requested_principal(spark):
    m = rows(spark, [
        ("p1", "USER", "a", "A", D(2024, 1, 1), None, None),
        ("p1", "USER", "a", "A", D(2024, 1, 1), None, None),   # the open row twice
        ("p2", "USER", "a", "A", D(2025, 2, 1), None, None),   # begins on the requested date
        ("p3", "USER", "a", "A", D(2024, 1, 1), None, None),
        ("p3", "USER", "b", "B", D(2024, 6, 1), None, None),   # two open rows
    ])
    request = lambda i, who, tenant, at: (i, who, "USER", tenant, None, D(2025, 2, 1), "admin", dt.datetime(2025, 1, at))
    ch = spark.createDataFrame([request("r1", "p1", "x", 5), request("r2", "p1", "y", 9), request("r3", "p2", "z", 5),
                                request("r4", "p3", "c", 5)], MAPPING_CHANGES)
    found = mapping_store.reassign_principals(m, ch)
    assert sorted((r.principal_name, r.tenant_id) for r in found.where("effective_to is null").collect()) == [("p1", "y"), ("p2", "z"), ("p3", "c")]
    assert found.where("effective_to <= effective_from").count() == 0


def test_rejected_rows_are_kept_once(spark):
    base = scratch_path(spark, "mapping-quarantine")
    cand = rows(spark, [("erin", None, "t1", None, D(2024, 5, 1), None, None)])
    for _ in range(2):
        mapping_store.append_mappings(spark, cand, f"{base}/table", f"{base}/quarantine")
    assert spark.read.parquet(f"{base}/quarantine").count() == 1
