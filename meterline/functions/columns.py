"""Column expressions used by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the tenant resolution tiers.
TAG = "TAG"
MAPPING = "MAPPING"
FALLBACK_IDENTITY = "FALLBACK_IDENTITY"
IDENTITY_FALLBACK = "IDENTITY_FALLBACK"
UNATTRIBUTABLE = "UNATTRIBUTABLE"
QUERY_TAG = "QUERY_TAG"
UNTAGGED = "Untagged"
UNATTRIBUTABLE_TENANT = "Unattributable"

# Query source fields in precedence order, with the source type each names.
QUERY_SOURCE_ORDER = [
    ("job_info.job_id", "JOB"),
    ("dashboard_id", "DASHBOARD"),
    ("notebook_id", "NOTEBOOK"),
    ("genie_space_id", "GENIE"),
    ("alert_id", "ALERT"),
    ("sql_query_id", "SAVED_QUERY"),
]

# Nodes behind each SQL warehouse t-shirt size; any other size counts as 3.
WAREHOUSE_NODES = {
    "2X-Small": 2, "X-Small": 3, "Small": 5, "Medium": 9, "Large": 17,
    "X-Large": 35, "2X-Large": 67, "3X-Large": 131, "4X-Large": 259,
}
DEFAULT_NODES = 3


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(d: dt.date | dt.datetime) -> Column:
    """A timestamp literal for a wall-clock instant in UTC, whatever the session zone."""
    if not isinstance(d, dt.datetime):
        d = dt.datetime(d.year, d.month, d.day)
    return F.make_timestamp(F.lit(d.year), F.lit(d.month), F.lit(d.day), F.lit(d.hour),
                            F.lit(d.minute), F.lit(d.second), F.lit("UTC"))


def date_lit(d: dt.date) -> Column:
    return F.make_date(F.lit(d.year), F.lit(d.month), F.lit(d.day))


# ---- periods -------------------------------------------------------------

def time_key(c: str | Column, grain: str = "Day") -> Column:
    """First day of the period holding a date: Week (Monday), Month, Quarter,
    Year; any other grain means the day itself."""
    unit = {"week": "week", "month": "month", "quarter": "quarter", "year": "year"}.get(
        str(grain).lower())
    d = F.to_date(col(c))
    return F.trunc(d, unit) if unit else d


def hour_key(c: str | Column) -> Column:
    """The hour bucket of a timestamp."""
    return F.date_trunc("hour", col(c))


def time_agg_key(c: str | Column, level: str = "DAY") -> Column:
    """String bucket: ``yyyy-MM-dd HH:00:00`` for HOUR, else ``yyyy-MM-dd``."""
    if str(level).upper() == "HOUR":
        return F.date_format(col(c), "yyyy-MM-dd HH:00:00")
    return F.date_format(col(c), "yyyy-MM-dd")


def in_date_range(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """Inclusive date filter on a date column."""
    return col(c).between(date_lit(start), date_lit(end))


def ts_in_date_range(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """The timestamp's date lies in [start, end]; written as a range on the raw
    timestamp so Parquet row groups can be skipped."""
    return (col(c) >= utc_instant(start)) & (col(c) < utc_instant(end + dt.timedelta(days=1)))


# ---- tenants -------------------------------------------------------------

def tag_value(tags: str | Column, key: str = "tenant") -> Column:
    """Value under an exact map key; null when the map or key is missing."""
    return col(tags).getItem(key)


def narrow_tags(tags: str | Column, key: str = "tenant") -> Column:
    """The tag map reduced to its ``key`` entry (exact key), so shuffles do
    not carry tags no job reads; lookups of ``key`` are unchanged."""
    return F.map_filter(col(tags), lambda k, v: k == F.lit(key))


def tag_tenant(tags: str | Column = "custom_tags") -> Column:
    """The tenant tag, or ``Untagged``."""
    return F.coalesce(tag_value(tags), F.lit(UNTAGGED))


def is_tagged(tags: str | Column = "custom_tags") -> Column:
    """1 when a tenant tag value exists (an empty string counts), else 0."""
    return F.when(tag_value(tags).isNotNull(), F.lit(1)).otherwise(F.lit(0))


def attribution_tier(tags: str | Column = "custom_tags",
                     run_as: str | Column = "identity_metadata.run_as") -> Column:
    """TAG, else IDENTITY_FALLBACK when run_as is set, else UNATTRIBUTABLE."""
    return (F.when(tag_value(tags).isNotNull(), F.lit(TAG))
            .when(col(run_as).isNotNull(), F.lit(IDENTITY_FALLBACK))
            .otherwise(F.lit(UNATTRIBUTABLE)))


def query_tenant(tags: str | Column = "query_tags", executed_by: str | Column = "executed_by",
                 mapped: str | Column | None = None) -> tuple[Column, Column]:
    """Tenant of a statement and its method: the query tag, else an optional
    mapped tenant, else the executing identity (which may be null)."""
    tag = tag_value(tags)
    if mapped is None:
        key = F.coalesce(tag, col(executed_by))
        method = F.when(tag.isNotNull(), F.lit(QUERY_TAG)).otherwise(F.lit(FALLBACK_IDENTITY))
    else:
        key = F.coalesce(tag, col(mapped), col(executed_by))
        method = (F.when(tag.isNotNull(), F.lit(QUERY_TAG))
                  .when(col(mapped).isNotNull(), F.lit(MAPPING))
                  .otherwise(F.lit(FALLBACK_IDENTITY)))
    return key, method


# ---- statements ----------------------------------------------------------

def compute_ms() -> Column:
    """Allocation weight: task time, else execution time, else 0 (0 stays 0)."""
    return F.coalesce(F.col("total_task_duration_ms"), F.col("execution_duration_ms"),
                      F.lit(0).cast("bigint"))


def queue_ms() -> Column:
    return F.coalesce(F.col("waiting_at_capacity_duration_ms"), F.lit(0).cast("bigint"))


def query_source(source: str = "query_source") -> tuple[Column, Column]:
    """Type and id of the first non-null origin; DIRECT with a null id otherwise."""
    fields = [(F.col(f"{source}.{path}"), label) for path, label in QUERY_SOURCE_ORDER]
    stype = F.lit("DIRECT")
    for c, label in reversed(fields):
        stype = F.when(c.isNotNull(), F.lit(label)).otherwise(stype)
    sid = F.coalesce(*[c for c, _ in fields])
    return stype, sid


# ---- warehouses ----------------------------------------------------------

def node_count(size: str | Column = "warehouse_size") -> Column:
    """Nodes of a warehouse size (case-sensitive); unknown sizes count 3."""
    pairs = []
    for k, v in WAREHOUSE_NODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.create_map(*pairs)[col(size)], F.lit(DEFAULT_NODES)).cast("int")


def warehouse_status(delete_time: str | Column = "delete_time") -> Column:
    return F.when(col(delete_time).isNotNull(), F.lit("Deleted")).otherwise(F.lit("Active"))


def warehouse_label(name: str | Column = "warehouse_name", wid: str | Column = "warehouse_id") -> Column:
    """``<name> (id:<id>)``; null when the name is null."""
    return F.concat(col(name), F.lit(" (id:"), col(wid), F.lit(")"))


def cost_model_label(wtype: str | Column = "warehouse_type") -> Column:
    return (F.when(col(wtype).contains("SERVERLESS"), F.lit("Serverless (no idle VM cost)"))
            .otherwise(F.lit("Classic/Pro (idle VM cost accrues)")))


# ---- filters and money ---------------------------------------------------

def multi_select(c: str | Column, values: Iterable[str] | str | None) -> Column:
    """Dashboard multi-select: ``all`` (or None) keeps every row, nulls
    included; an empty list keeps none."""
    if values is None:
        return F.lit(True)
    if isinstance(values, str):
        values = [values]
    values = list(values)
    if any(str(v).lower() == "all" for v in values):
        return F.lit(True)
    if not values:
        return F.lit(False)
    return F.coalesce(col(c).isin(values), F.lit(False))


def apply_discount(cost: str | Column, discount: float) -> Column:
    return col(cost) * F.lit(1.0 - float(discount))


def pct(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """round(100 * part / whole, digits); null when whole is 0 or null."""
    return F.round(F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double")),
                   digits)
