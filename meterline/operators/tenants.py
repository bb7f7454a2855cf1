"""Tenant resolution: tags, the principal-to-tenant map and identities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import (
    FALLBACK_IDENTITY, MAPPING, TAG, UNATTRIBUTABLE, UNATTRIBUTABLE_TENANT, date_lit, tag_value,
)


def active_mappings(mapping: DataFrame, as_of: dt.date) -> DataFrame:
    """Mappings whose ``effective_to`` is open or after ``as_of``.

    ``effective_from`` is not consulted, so a future-dated row is already
    active and two open rows of one principal both apply.
    """
    return mapping.where(F.col("effective_to").isNull() | (F.col("effective_to") > date_lit(as_of)))


def _map_side(mapping: DataFrame, key: str) -> DataFrame:
    m = mapping.select(F.col("principal_name").alias(key),
                       F.col("tenant_id").alias("mapped_tenant_id"),
                       F.col("tenant_name").alias("mapped_tenant_name"))
    return m


def resolve_tenants(usage: DataFrame, mapping: DataFrame, as_of: dt.date) -> DataFrame:
    """Tenant of each usage row: tag (TAG), else an active mapping of its
    run-as principal (MAPPING), else the principal (FALLBACK_IDENTITY), else
    ``Unattributable`` (UNATTRIBUTABLE).

    The join is exact on the principal name; a row matching k active mapping
    rows appears k times.  Spark broadcasts the map while it is small; a larger
    one is shuffled, and adaptive execution splits a hot principal.
    """
    m = _map_side(active_mappings(mapping, as_of), "_principal")
    u = usage.withColumn("run_as_principal", F.col("identity_metadata.run_as"))
    j = u.join(m, u["run_as_principal"] == m["_principal"], "left").drop("_principal")
    tag = tag_value("custom_tags")
    return j.withColumns({
        "tag_tenant": tag,
        "tenant_key": F.coalesce(tag, F.col("mapped_tenant_id"), F.col("run_as_principal"),
                                 F.lit(UNATTRIBUTABLE_TENANT)),
        "tenant_display_name": F.coalesce(tag, F.col("mapped_tenant_name"), F.col("run_as_principal"),
                                          F.lit(UNATTRIBUTABLE_TENANT)),
        "resolution_method": (F.when(tag.isNotNull(), F.lit(TAG))
                              .when(F.col("mapped_tenant_id").isNotNull(), F.lit(MAPPING))
                              .when(F.col("run_as_principal").isNotNull(), F.lit(FALLBACK_IDENTITY))
                              .otherwise(F.lit(UNATTRIBUTABLE))),
    })


RESOLVED_COLUMNS = [
    "usage_record_id", "workspace_id", "usage_date", "billing_origin_product", "sku_name",
    "usage_quantity", "usage_unit", "run_as_principal", "tag_tenant", "mapped_tenant_id",
    "mapped_tenant_name", "tenant_key", "tenant_display_name", "resolution_method",
]


def resolve_tenants_at_usage_date(usage: DataFrame, mapping: DataFrame) -> DataFrame:
    """Tenant per usage row using the mapping valid on the row's own date:
    ``effective_from <= usage_date < effective_to`` (open end allowed).

    Exact repeated mapping rows count once and a row with several valid
    mappings appears once per distinct tenant.
    """
    m = mapping.select(F.col("principal_name").alias("_principal"), "tenant_id",
                       "effective_from", "effective_to").distinct()
    m = m.groupBy("_principal", "tenant_id").agg(
        F.collect_set(F.struct("effective_from", "effective_to")).alias("_periods"))
    u = usage.withColumn("run_as_principal", F.col("identity_metadata.run_as"))
    valid = F.exists(F.col("_periods"), lambda p: (p["effective_from"] <= u["usage_date"]) & (
        p["effective_to"].isNull() | (u["usage_date"] < p["effective_to"])))
    j = u.join(m, (u["run_as_principal"] == m["_principal"]) & valid, "left")
    tag = tag_value("custom_tags")
    return (j.withColumn("tenant_key", F.coalesce(tag, F.col("tenant_id"), F.col("run_as_principal"),
                                                  F.lit(UNATTRIBUTABLE_TENANT)))
            .withColumn("resolution_method",
                        F.when(tag.isNotNull(), F.lit(TAG))
                        .when(F.col("tenant_id").isNotNull(), F.lit(MAPPING))
                        .when(F.col("run_as_principal").isNotNull(), F.lit(FALLBACK_IDENTITY))
                        .otherwise(F.lit(UNATTRIBUTABLE))))


def map_statement_principals(stmts: DataFrame, mapping: DataFrame, as_of: dt.date,
                             one_tenant: bool = False) -> DataFrame:
    """Left join of ``executed_by`` to active mappings as ``mapped_tenant_id``.

    A statement matching k distinct (principal, tenant) pairs appears k times;
    with ``one_tenant`` only the mapping that took effect last counts (then the
    smaller tenant), and every statement appears once.
    """
    m = active_mappings(mapping, as_of)
    if one_tenant:
        m = m.groupBy(F.col("principal_name").alias("_principal")).agg(
            F.min_by("tenant_id", F.struct(-F.unix_date("effective_from"), "tenant_id")).alias("mapped_tenant_id"))
    else:
        m = m.select(F.col("principal_name").alias("_principal"), F.col("tenant_id").alias("mapped_tenant_id")).distinct()
    return stmts.join(m, stmts["executed_by"] == m["_principal"], "left").drop("_principal")
