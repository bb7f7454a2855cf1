-- Valid statements, one per statement id (DuckDB).
SELECT statement_id, workspace_id, compute.warehouse_id AS warehouse_id, executed_by, execution_status,
       start_time, end_time, total_duration_ms, execution_duration_ms, total_task_duration_ms,
       waiting_at_capacity_duration_ms, query_tags
FROM query_history
WHERE statement_id IS NOT NULL AND start_time IS NOT NULL AND execution_status IS NOT NULL
  AND NOT coalesce(end_time < start_time, false)
QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
