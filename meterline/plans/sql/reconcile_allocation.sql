-- Billed against allocated warehouse cost with the gap by cause (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date BETWEEN DATE '2025-03-02' AND DATE '2025-04-01'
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
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND execution_status = 'FINISHED' AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-03-02' AND DATE '2025-04-01'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
w AS (SELECT wid, hr, sum(compute_ms) AS weight FROM q GROUP BY 1, 2),
s AS (
  SELECT sum(hour_cost_usd) AS billed_usd,
         sum(CASE WHEN w.weight IS NULL THEN hour_cost_usd ELSE 0.0 END) AS idle_usd,
         sum(CASE WHEN w.weight = 0 THEN hour_cost_usd ELSE 0.0 END) AS zero_weight_usd
  FROM pools LEFT JOIN w ON w.wid = pools.warehouse_id AND w.hr = pools.usage_hour
),
cur AS (
  SELECT CAST(round(sum(u.usage_quantity * lp.pricing.effective_list."default"), 2) AS DOUBLE) AS current_rate_usd
  FROM u JOIN list_prices lp ON u.sku_name = lp.sku_name AND u.usage_unit = lp.usage_unit
  WHERE lp.price_end_time IS NULL
)
SELECT coalesce(billed_usd, 0.0) AS billed_usd,
       coalesce(billed_usd, 0.0) - coalesce(idle_usd, 0.0) - coalesce(zero_weight_usd, 0.0) AS allocated_usd,
       coalesce(idle_usd, 0.0) AS idle_usd, coalesce(zero_weight_usd, 0.0) AS zero_weight_usd,
       round(100.0 * (coalesce(idle_usd, 0.0) + coalesce(zero_weight_usd, 0.0)) / nullif(billed_usd, 0), 2) AS gap_pct,
       round(100.0 * (coalesce(idle_usd, 0.0) + coalesce(zero_weight_usd, 0.0)) / nullif(billed_usd, 0), 2) < 1 AS passed,
       cur.current_rate_usd
FROM s, cur
