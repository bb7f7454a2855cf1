-- Warehouse cost no statement absorbed, per warehouse (DuckDB).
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
pools AS (
  SELECT usage_metadata.warehouse_id AS warehouse_id,
         date_trunc('hour', usage_end_time AT TIME ZONE 'UTC') AS usage_hour,
         sum(cost) AS hour_cost_usd, CAST(sum(usage_quantity) AS DECIMAL(38,6)) AS hour_dbus
  FROM priced GROUP BY 1, 2
),
q AS (
  SELECT *, compute.warehouse_id AS wid,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
h AS (SELECT wid, hr, count(*) AS queries, sum(compute_ms) AS compute_ms FROM q GROUP BY 1, 2),
s AS (
  SELECT pools.warehouse_id, count(*) AS billed_hours, sum(hour_cost_usd) AS billed_usd,
         sum(CASE WHEN h.queries IS NULL THEN hour_cost_usd ELSE 0.0 END) AS idle_usd,
         sum(CASE WHEN h.queries IS NOT NULL AND h.compute_ms = 0 THEN hour_cost_usd ELSE 0.0 END) AS zero_weight_usd
  FROM pools LEFT JOIN h ON h.wid = pools.warehouse_id AND h.hr = pools.usage_hour
  GROUP BY 1
)
SELECT *, round(100.0 * idle_usd / nullif(billed_usd, 0), 2) AS idle_pct FROM s
