"""Tenant resolution jobs and the upkeep of the principal-to-tenant map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import (
    FALLBACK_IDENTITY, MAPPING, TAG, UNATTRIBUTABLE, UNATTRIBUTABLE_TENANT, date_lit, in_date_range, narrow_tags, tag_value, time_key,
)
from meterline.operators.common import distinct_by, is_marked_unique
from meterline.operators.pricing import DBUS, normalize_prices, price_usage
from meterline.operators.tenants import (
    RESOLVED_COLUMNS, active_mappings, resolve_tenants, resolve_tenants_at_usage_date,
)
from meterline.plans.reports import load_tables
from meterline.session import apply_job_conf, scratch_path
from meterline.sources import mapping_store
from meterline.sources.tables import read_table, store_in_catalog
from meterline.window import DEFAULT_WINDOW, ReportWindow

RESOLVER_VIEW = "tenant_resolver"


def publish_resolver(usage: DataFrame, mapping: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                     view_name: str = RESOLVER_VIEW) -> DataFrame:
    """Register the resolver as a replaceable temporary view and return it.

    The view is a stored plan: no data moves until it is read."""
    u = usage.select("usage_record_id", "workspace_id", "usage_date", "billing_origin_product", "sku_name",
                     "usage_quantity", "usage_unit", "identity_metadata",
                     narrow_tags("custom_tags").alias("custom_tags"))
    u = distinct_by(u, "usage_record_id")
    resolved = resolve_tenants(u, mapping, window.as_of).select(*RESOLVED_COLUMNS)
    resolved.createOrReplaceTempView(view_name)
    return usage.sparkSession.table(view_name)


def list_active_mappings(mapping: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Mappings active at as_of (future-dated rows included), by tenant and principal."""
    return (active_mappings(mapping, window.as_of)
            .select("principal_name", "tenant_id", "effective_from", "effective_to")
            .orderBy("tenant_id", "principal_name"))


def mapping_overlaps(mapping: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Principals with overlapping periods or future-dated active rows.

    ``active_rows`` counts distinct rows active at as_of; ``overlapping`` is
    set when two distinct rows' periods intersect; ``future`` when an active
    row starts after as_of.  Empty periods (end not after start) intersect
    nothing."""
    rows = mapping.distinct()
    nonempty = rows.where(F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from")))
    flagged = mapping_store.flag_overlaps(nonempty)
    over = flagged.groupBy("principal_name").agg(F.max(F.col("overlaps").cast("int")).alias("_o"))
    as_of = date_lit(window.as_of)
    active = F.col("effective_to").isNull() | (F.col("effective_to") > as_of)
    per = (rows.groupBy("principal_name")
           .agg(F.sum(active.cast("int")).cast("bigint").alias("active_rows"),
                F.max((active & (F.col("effective_from") > as_of)).cast("int")).alias("_f")))
    j = per.join(over, "principal_name", "left")
    out = j.select("principal_name", "active_rows",
                   (F.coalesce("_o", F.lit(0)) == 1).alias("overlapping"),
                   (F.col("_f") == 1).alias("future"))
    return out.where(F.col("overlapping") | F.col("future"))


def mapping_name_mismatches(usage: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapped principal names that never match a usage identity exactly but
    do once both are trimmed and lower-cased; such rows silently leave that
    usage unmapped.  Per (principal_name, run_as): the distinct usage records
    of that identity.

    Usage is reduced to one row per identity (map-side combined) before it
    meets the map, so the join works on principals, not on records."""
    u = distinct_by(usage.select("usage_record_id", F.col("identity_metadata.run_as").alias("run_as"))
                    .where(F.col("run_as").isNotNull()), "usage_record_id")
    ids = (u.groupBy("run_as").agg(F.count("*").alias("usage_records"))
           .withColumn("_norm", F.lower(F.trim(F.col("run_as")))))
    names = mapping.select("principal_name").distinct()
    exact = names.join(ids.select(F.col("run_as").alias("principal_name")), "principal_name", "left_semi")
    unmatched = (names.join(exact, "principal_name", "left_anti")
                 .withColumn("_norm", F.lower(F.trim(F.col("principal_name")))))
    return (unmatched.join(ids, "_norm")
            .select("principal_name", "run_as", "usage_records")
            .orderBy(F.desc("usage_records"), "principal_name", "run_as"))


def suggest_principal_mappings(usage: DataFrame, history: DataFrame, mapping: DataFrame,
                               window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """A tenant for each principal without an active mapping, by majority of the
    tenant tags on its own usage records and statements.

    Tags that differ in case or outer spaces count as one, in trimmed lower case;
    empty ones count as none.  Ties go to the first tenant in string order, and a
    principal without tags gets null.  Per principal: tenant_id, the rows that
    support it, all tagged rows, and the untagged rows that the mapping would
    attribute.  Both facts shrink to one row per principal and tag before they meet.
    """
    def evidence(rows: DataFrame, key: str, principal: str, tags: str) -> DataFrame:
        rows = rows.where(F.col(principal).isNotNull()).select(key, F.col(principal).alias("principal_name"), tag_value(tags).alias("tag"))
        tag = F.lower(F.trim("tag"))
        return distinct_by(rows, key).groupBy("principal_name", F.when(tag != "", tag).alias("tenant_id")).agg(F.count("*").alias("n"))

    found = evidence(usage, "usage_record_id", "identity_metadata.run_as", "custom_tags").unionByName(
        evidence(history, "statement_id", "executed_by", "query_tags"))
    mapped = active_mappings(mapping, window.as_of).select("principal_name")
    votes = found.join(mapped, "principal_name", "left_anti").groupBy("principal_name", "tenant_id").agg(F.sum("n").alias("n"))
    tagged = F.col("tenant_id").isNotNull()
    most = F.min(F.when(tagged, F.struct((-F.col("n")).alias("n"), "tenant_id")))
    count = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    return (votes.groupBy("principal_name").agg(most.alias("most"), count(tagged).alias("tagged_rows"), count(~tagged).alias("untagged_rows"))
            .select("principal_name", "most.tenant_id", F.coalesce(-F.col("most.n"), F.lit(0)).alias("supporting_rows"), "tagged_rows", "untagged_rows"))


def create_resolver_view(spark: SparkSession, schema: str, as_of: dt.date | None = None, view_name: str = RESOLVER_VIEW) -> str:
    """Create or replace the resolver as a permanent view in catalog schema
    ``schema``, over its tables ``billing_usage`` and ``tenant_key_mapping``.

    Every session on the catalog can read it, and it shows the tables' current
    rows.  Mappings are those active at ``as_of``, or on the day of reading if none
    is given.  Columns are those of ``publish_resolver`` and ``usage_end_time``,
    by which usage is priced.  Returns the view's full name."""
    usage = spark.table(f"{schema}.billing_usage")
    once = "" if is_marked_unique(usage, "usage_record_id") else "distinct"
    day = f"date'{as_of.isoformat()}'" if as_of else "current_date()"
    spark.sql(f"""
        create or replace view {schema}.{view_name} as
        select usage_record_id, workspace_id, usage_date, usage_end_time, billing_origin_product, sku_name, usage_quantity, usage_unit,
               run_as_principal, tag_tenant, m.tenant_id as mapped_tenant_id, m.tenant_name as mapped_tenant_name,
               coalesce(tag_tenant, m.tenant_id, run_as_principal, '{UNATTRIBUTABLE_TENANT}') as tenant_key,
               coalesce(tag_tenant, m.tenant_name, run_as_principal, '{UNATTRIBUTABLE_TENANT}') as tenant_display_name,
               case when tag_tenant is not null then '{TAG}' when m.tenant_id is not null then '{MAPPING}'
                    when run_as_principal is not null then '{FALLBACK_IDENTITY}' else '{UNATTRIBUTABLE}' end as resolution_method
        from (select {once} usage_record_id, workspace_id, usage_date, usage_end_time, billing_origin_product, sku_name, usage_quantity,
                     usage_unit, identity_metadata.run_as as run_as_principal, custom_tags['tenant'] as tag_tenant
              from {schema}.billing_usage)
        left join (select * from {schema}.tenant_key_mapping where effective_to is null or effective_to > {day}) m
        on run_as_principal = m.principal_name""")
    return f"{schema}.{view_name}"


def resolved_tenant_spend(spark: SparkSession, schema: str, window: ReportWindow = DEFAULT_WINDOW, grain: str = "Month") -> DataFrame:
    """Spend on all products per period, tenant and way of resolution, read through
    the permanent resolver view of catalog schema ``schema``."""
    usage = spark.table(f"{schema}.{RESOLVER_VIEW}").where(in_date_range("usage_date", window.start, window.end))
    priced = price_usage(usage, normalize_prices(read_table(spark, f"catalog:{schema}", "list_prices"), window.as_of))
    return (priced.groupBy(time_key("usage_date", grain).alias("time_key"), "tenant_key", "resolution_method")
            .agg(F.sum("cost").cast("double").alias("cost_usd"), F.sum("usage_quantity").cast(DBUS).alias("dbus")))


# ---- jobs over a dataset folder ------------------------------------------

def suggest_principal_mappings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed tenants of principals without an active mapping."""
    t = load_tables(spark, tables_dir)
    return suggest_principal_mappings(t.usage, t.history, t.mapping)


def resolved_tenant_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dataset in a new catalog schema and create the resolver view there
    in a session of its own, then report through it from this one."""
    publisher = apply_job_conf(spark.newSession())
    schema = store_in_catalog(publisher, tables_dir, ["billing_usage", "list_prices", "tenant_key_mapping"])
    create_resolver_view(publisher, schema, DEFAULT_WINDOW.as_of)
    return resolved_tenant_spend(apply_job_conf(spark), schema)


def resolve_tenants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolver view over all usage, published as ``tenant_resolver``."""
    t = load_tables(spark, tables_dir)
    return publish_resolver(t.usage, t.mapping)


def resolve_tenants_as_of_usage_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenant per usage record using the mapping valid on its usage date."""
    t = load_tables(spark, tables_dir)
    u = t.usage.select("usage_record_id", "usage_date", "identity_metadata",
                       narrow_tags("custom_tags").alias("custom_tags"))
    u = distinct_by(u, "usage_record_id")
    return resolve_tenants_at_usage_date(u, t.mapping).select(
        "usage_record_id", "usage_date", "run_as_principal", "tenant_key", "resolution_method")


def list_active_mappings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mappings active at as_of."""
    t = load_tables(spark, tables_dir)
    return list_active_mappings(t.mapping)


def mapping_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principals with overlapping or future-dated mappings."""
    t = load_tables(spark, tables_dir)
    return mapping_overlaps(t.mapping)


def load_tenant_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty mapping table in a fresh folder of the shared
    checkpoint location and append the dataset's hand-entered rows twice;
    the second append must add nothing.  Returns the stored table."""
    t = load_tables(spark, tables_dir)
    base = scratch_path(spark, "tenant-mapping")
    table, quarantine = f"{base}/table", f"{base}/quarantine"
    mapping_store.append_mappings(spark, t.mapping, table, quarantine)
    return mapping_store.append_mappings(spark, t.mapping, table, quarantine)


def reassign_principals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the dataset's reassignment requests to its mapping table and
    return the new version, written to a fresh folder and read back."""
    t = load_tables(spark, tables_dir)
    new = mapping_store.reassign_principals(t.mapping, t.changes)
    path = mapping_store.write_version(new, scratch_path(spark, "tenant-mapping-versions"))
    return mapping_store.read_mapping_table(spark, path)


def mapping_name_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped principals that match usage only after trimming and case-folding."""
    t = load_tables(spark, tables_dir)
    return mapping_name_mismatches(t.usage, t.mapping)
