-- Billed, active and idle hours per warehouse (DuckDB).
WITH q AS (
  SELECT *, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND execution_status = 'FINISHED' AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
b AS (
  SELECT usage_metadata.warehouse_id AS warehouse_id,
         count(DISTINCT date_trunc('hour', usage_end_time AT TIME ZONE 'UTC')) AS billed
  FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY 1
),
a AS (SELECT wid AS warehouse_id, count(DISTINCT hr) AS active FROM q GROUP BY 1)
SELECT coalesce(b.warehouse_id, a.warehouse_id) AS warehouse_id,
       CAST(coalesce(b.billed, 0) AS BIGINT) AS billed_hours,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active_query_hours,
       CAST(greatest(coalesce(b.billed, 0) - coalesce(a.active, 0), 0) AS BIGINT) AS idle_hours
FROM b FULL OUTER JOIN a ON a.warehouse_id = b.warehouse_id
