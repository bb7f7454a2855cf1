-- Per-warehouse cost and statement statistics (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
p AS (
  SELECT sku_name, usage_unit, price_start_time,
         coalesce(price_end_time, TIMESTAMPTZ '2025-04-02 00:00:00+00') AS price_end_time,
         pricing.effective_list."default" AS unit_px
  FROM list_prices WHERE currency_code = 'USD'
),
priced AS (
  SELECT u.*, p.price_start_time, p.unit_px, p.sku_name IS NOT NULL AS is_priced,
         CAST(u.usage_quantity AS DOUBLE) * CAST(coalesce(p.unit_px, 0) AS DOUBLE) AS cost
  FROM u LEFT JOIN p ON u.sku_name = p.sku_name AND u.usage_unit = p.usage_unit
    AND u.usage_end_time BETWEEN p.price_start_time AND p.price_end_time
),
q AS (
  SELECT *, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
c AS (SELECT usage_metadata.warehouse_id AS warehouse_id, sum(cost) AS cost FROM priced GROUP BY 1),
s AS (
  SELECT wid AS warehouse_id, count(*) AS query_count,
         avg(CASE WHEN execution_status = 'FAILED' THEN 1.0 ELSE 0.0 END) AS failed_rate,
         avg(CASE WHEN coalesce(from_result_cache, false) THEN 1.0 ELSE 0.0 END) AS cache_hit_rate,
         quantile_cont(total_duration_ms, 0.5) AS p50_duration_ms,
         quantile_cont(total_duration_ms, 0.95) AS p95_duration_ms,
         sum(coalesce(waiting_at_capacity_duration_ms, 0)) AS total_queue_ms,
         sum(spilled_local_bytes) AS spilled_bytes
  FROM q GROUP BY 1
)
SELECT coalesce(c.warehouse_id, s.warehouse_id) AS warehouse_id, coalesce(c.cost, 0.0) AS cost_usd,
       CAST(coalesce(s.query_count, 0) AS BIGINT) AS query_count, s.failed_rate, s.cache_hit_rate,
       CAST(s.p50_duration_ms AS DOUBLE) AS p50_duration_ms, CAST(s.p95_duration_ms AS DOUBLE) AS p95_duration_ms,
       CAST(coalesce(s.total_queue_ms, 0) AS BIGINT) AS total_queue_ms,
       CAST(coalesce(s.spilled_bytes, 0) AS BIGINT) AS spilled_bytes
FROM c FULL OUTER JOIN s ON c.warehouse_id = s.warehouse_id
