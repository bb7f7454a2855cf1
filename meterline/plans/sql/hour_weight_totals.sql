-- Statements and compute time per warehouse-hour (DuckDB).
WITH q AS (
  SELECT *, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
)
SELECT wid AS warehouse_id, hr AS query_start_hour, count(*) AS statements,
       CAST(sum(compute_ms) AS BIGINT) AS total_compute_ms_in_hour
FROM q GROUP BY 1, 2
