-- Distinct warehouse-hours with SQL warehouse billing (DuckDB).
SELECT DISTINCT usage_metadata.warehouse_id AS warehouse_id,
       date_trunc('hour', usage_end_time AT TIME ZONE 'UTC') AS usage_hour
FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
