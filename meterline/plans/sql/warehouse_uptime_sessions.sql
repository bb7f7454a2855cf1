-- Runs of consecutive billed hours per warehouse (DuckDB).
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
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND execution_status = 'FINISHED'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
act AS (SELECT DISTINCT wid, hr FROM q),
k AS (
  SELECT pools.*, act.wid IS NOT NULL AS active,
         epoch(usage_hour) / 3600 - row_number() OVER (PARTITION BY warehouse_id ORDER BY usage_hour) AS grp
  FROM pools LEFT JOIN act ON act.wid = pools.warehouse_id AND act.hr = pools.usage_hour
)
SELECT warehouse_id, min(usage_hour) AS session_start, count(*) AS hours, sum(hour_cost_usd) AS cost_usd,
       count(*) FILTER (WHERE active) AS active_hours
FROM k GROUP BY warehouse_id, grp
