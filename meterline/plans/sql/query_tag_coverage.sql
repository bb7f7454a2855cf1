-- Check 4: query-tag share of finished warehouse statements (DuckDB).
WITH q AS (
  SELECT *, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND execution_status = 'FINISHED' AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-03-02' AND DATE '2025-04-01'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
c AS (
  SELECT CASE WHEN query_tags['tenant'] IS NOT NULL THEN 'QUERY_TAG' ELSE 'FALLBACK_IDENTITY' END AS resolution,
         count(*) AS query_count FROM q GROUP BY 1
)
SELECT resolution, query_count, round(100.0 * query_count / sum(query_count) OVER (), 2) AS pct_queries FROM c
