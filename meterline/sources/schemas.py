"""Declared schemas of the input tables.

The usage ledger, price list, query history and warehouse change log are
billing-system exports; the mapping table is the one table this library
creates.  Reading with these schemas makes a file with different types fail
instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
L = T.LongType()

QUANTITY = T.DecimalType(18, 6)
PRICE = T.DecimalType(38, 18)
TAGS = T.MapType(S, S)


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


BILLING_USAGE = T.StructType([
    _f("usage_record_id", S), _f("workspace_id", S), _f("record_type", S),
    _f("sku_name", S), _f("usage_unit", S), _f("usage_quantity", QUANTITY),
    _f("usage_start_time", TS), _f("usage_end_time", TS), _f("usage_date", D),
    _f("ingestion_date", D), _f("billing_origin_product", S),
    _f("usage_metadata", T.StructType([
        _f("warehouse_id", S), _f("job_id", S), _f("cluster_id", S), _f("endpoint_name", S)])),
    _f("identity_metadata", T.StructType([_f("run_as", S)])),
    _f("custom_tags", TAGS),
])

QUERY_SOURCE = T.StructType([
    _f("job_info", T.StructType([_f("job_id", S)])), _f("dashboard_id", S),
    _f("notebook_id", S), _f("genie_space_id", S), _f("alert_id", S), _f("sql_query_id", S),
])

QUERY_HISTORY = T.StructType([
    _f("statement_id", S), _f("workspace_id", S),
    _f("compute", T.StructType([_f("warehouse_id", S)])),
    _f("executed_by", S), _f("execution_status", S), _f("client_application", S),
    _f("from_result_cache", T.BooleanType()), _f("statement_text", S),
    _f("start_time", TS), _f("end_time", TS), _f("update_time", TS),
    _f("total_duration_ms", L), _f("execution_duration_ms", L),
    _f("total_task_duration_ms", L), _f("waiting_at_capacity_duration_ms", L),
    _f("read_rows", L), _f("produced_rows", L), _f("read_bytes", L),
    _f("written_bytes", L), _f("spilled_local_bytes", L),
    _f("query_source", QUERY_SOURCE), _f("query_tags", TAGS),
])

WAREHOUSES = T.StructType([
    _f("warehouse_id", S), _f("workspace_id", S), _f("warehouse_name", S),
    _f("warehouse_type", S), _f("warehouse_size", S), _f("change_time", TS),
    _f("delete_time", TS),
])

LIST_PRICES = T.StructType([
    _f("sku_name", S), _f("usage_unit", S), _f("currency_code", S),
    _f("price_start_time", TS), _f("price_end_time", TS),
    _f("pricing", T.StructType([
        _f("default", PRICE), _f("effective_list", T.StructType([_f("default", PRICE)]))])),
])

# The principal map: four columns may never be null.
TENANT_KEY_MAPPING = T.StructType([
    _f("principal_name", S, False), _f("principal_type", S, False),
    _f("tenant_id", S, False), _f("tenant_name", S),
    _f("effective_from", D, False), _f("effective_to", D), _f("notes", S),
])

MAPPING_CHANGES = T.StructType([
    _f("request_id", S), _f("principal_name", S), _f("principal_type", S),
    _f("tenant_id", S), _f("tenant_name", S), _f("effective_from", D),
    _f("requested_by", S), _f("requested_at", TS),
])

WORKSPACES = T.StructType([
    _f("workspace_id", S), _f("workspace_name", S), _f("workspace_url", S),
    _f("create_time", TS), _f("status", S),
])

DECLARED = {
    "billing_usage": BILLING_USAGE,
    "query_history": QUERY_HISTORY,
    "warehouses": WAREHOUSES,
    "list_prices": LIST_PRICES,
    "tenant_key_mapping": TENANT_KEY_MAPPING,
    "mapping_changes": MAPPING_CHANGES,
    "workspaces": WORKSPACES,
}
