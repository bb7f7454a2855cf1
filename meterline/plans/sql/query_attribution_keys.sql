-- Weight, queue, source and tenant per warehouse statement (DuckDB).
WITH q AS (
  SELECT *, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND TRUE
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
)
SELECT statement_id, wid AS warehouse_id, compute_ms,
       coalesce(waiting_at_capacity_duration_ms, 0) AS queue_ms,
       CASE WHEN query_source.job_info.job_id IS NOT NULL THEN 'JOB'
            WHEN query_source.dashboard_id IS NOT NULL THEN 'DASHBOARD'
            WHEN query_source.notebook_id IS NOT NULL THEN 'NOTEBOOK'
            WHEN query_source.genie_space_id IS NOT NULL THEN 'GENIE'
            WHEN query_source.alert_id IS NOT NULL THEN 'ALERT'
            WHEN query_source.sql_query_id IS NOT NULL THEN 'SAVED_QUERY'
            ELSE 'DIRECT' END AS query_source_type,
       coalesce(query_source.job_info.job_id, query_source.dashboard_id, query_source.notebook_id,
                query_source.genie_space_id, query_source.alert_id, query_source.sql_query_id) AS query_source_id,
       coalesce(query_tags['tenant'], executed_by) AS tenant_key,
       CASE WHEN query_tags['tenant'] IS NOT NULL THEN 'QUERY_TAG' ELSE 'FALLBACK_IDENTITY' END AS tenant_resolution_method
FROM q
