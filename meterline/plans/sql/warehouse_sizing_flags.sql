-- Undersized and oversized warehouse flags (DuckDB).
WITH q AS (
  SELECT *, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
sh AS (
  SELECT wid AS warehouse_id,
         avg(CASE WHEN coalesce(waiting_at_capacity_duration_ms, 0) > 0 THEN 1.0 ELSE 0.0 END) AS queued_share,
         avg(CASE WHEN coalesce(spilled_local_bytes, 0) > 0 THEN 1.0 ELSE 0.0 END) AS spilled_share
  FROM q GROUP BY 1
),
b AS (
  SELECT usage_metadata.warehouse_id AS warehouse_id,
         count(DISTINCT date_trunc('hour', usage_end_time AT TIME ZONE 'UTC')) AS billed
  FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY 1
),
a AS (SELECT wid AS warehouse_id, count(DISTINCT hr) AS active FROM q WHERE execution_status = 'FINISHED' GROUP BY 1),
i AS (
  SELECT b.warehouse_id, CAST(greatest(b.billed - coalesce(a.active, 0), 0) AS DOUBLE) / b.billed AS idle_share
  FROM b LEFT JOIN a ON a.warehouse_id = b.warehouse_id
)
SELECT sh.warehouse_id, sh.queued_share, sh.spilled_share, i.idle_share,
       sh.queued_share > 0.2 OR sh.spilled_share > 0.1 AS undersized,
       coalesce(i.idle_share > 0.5, false) AS oversized
FROM sh LEFT JOIN i ON i.warehouse_id = sh.warehouse_id
