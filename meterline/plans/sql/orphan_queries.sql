-- Warehouse statements whose start hour has no billed usage (DuckDB).
WITH q AS (
  SELECT *, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
bh AS (
  SELECT DISTINCT usage_metadata.warehouse_id AS warehouse_id,
         date_trunc('hour', usage_end_time AT TIME ZONE 'UTC') AS usage_hour
  FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
)
SELECT q.statement_id, q.wid AS warehouse_id, q.hr AS query_start_hour, q.execution_status
FROM q LEFT JOIN bh ON bh.warehouse_id = q.wid AND bh.usage_hour = q.hr
WHERE bh.warehouse_id IS NULL
