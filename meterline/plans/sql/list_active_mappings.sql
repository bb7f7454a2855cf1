-- Mappings active at as_of (DuckDB).
SELECT principal_name, tenant_id, effective_from, effective_to FROM tenant_key_mapping
WHERE effective_to IS NULL OR effective_to > DATE '2025-04-01'
