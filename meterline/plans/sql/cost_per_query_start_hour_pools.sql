-- Per-statement cost with pools keyed by the usage start hour (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage
  WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL
    AND usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
p AS (
  SELECT sku_name, usage_unit, price_start_time,
         coalesce(price_end_time, TIMESTAMPTZ '2025-04-02 00:00:00+00') AS price_end_time,
         pricing.effective_list."default" AS unit_px
  FROM list_prices WHERE currency_code = 'USD'
),
pools AS (
  SELECT u.usage_metadata.warehouse_id AS warehouse_id,
         date_trunc('hour', u.usage_start_time AT TIME ZONE 'UTC') AS hr,
         sum(CAST(u.usage_quantity AS DOUBLE) * CAST(coalesce(p.unit_px, 0) AS DOUBLE)) AS hour_cost_usd,
         sum(CAST(u.usage_quantity AS DOUBLE)) AS hour_dbus
  FROM u LEFT JOIN p ON u.sku_name = p.sku_name AND u.usage_unit = p.usage_unit
    AND u.usage_end_time BETWEEN p.price_start_time AND p.price_end_time
  GROUP BY 1, 2
),
q AS (
  SELECT statement_id, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history
  WHERE compute.warehouse_id IS NOT NULL
    AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
tot AS (SELECT wid, hr, sum(compute_ms) AS total FROM q GROUP BY 1, 2)
SELECT q.statement_id, q.wid AS warehouse_id, q.hr AS query_start_hour,
       CASE WHEN tot.total = 0 THEN 0.0
            ELSE CAST(q.compute_ms AS DOUBLE) / CAST(tot.total AS DOUBLE) * pools.hour_cost_usd END
         AS query_attributed_dollars_estimation,
       CASE WHEN tot.total = 0 THEN 0.0
            ELSE CAST(q.compute_ms AS DOUBLE) / CAST(tot.total AS DOUBLE) * pools.hour_dbus END
         AS query_attributed_dbus_estimation
FROM q JOIN tot ON q.wid = tot.wid AND q.hr = tot.hr
JOIN pools ON pools.warehouse_id = q.wid AND pools.hr = q.hr
