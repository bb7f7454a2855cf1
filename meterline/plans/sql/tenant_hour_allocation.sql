-- Allocated cost per tenant, warehouse, hour and resolution method (DuckDB).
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
         date_trunc('hour', u.usage_end_time AT TIME ZONE 'UTC') AS hr,
         sum(CAST(u.usage_quantity AS DOUBLE) * CAST(coalesce(p.unit_px, 0) AS DOUBLE)) AS hour_cost_usd,
         sum(CAST(u.usage_quantity AS DOUBLE)) AS hour_dbus
  FROM u LEFT JOIN p ON u.sku_name = p.sku_name AND u.usage_unit = p.usage_unit
    AND u.usage_end_time BETWEEN p.price_start_time AND p.price_end_time
  GROUP BY 1, 2
),
q AS (
  SELECT compute.warehouse_id AS warehouse_id,
         date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr,
         coalesce(query_tags['tenant'], executed_by) AS tenant_key,
         CASE WHEN query_tags['tenant'] IS NOT NULL THEN 'QUERY_TAG' ELSE 'FALLBACK_IDENTITY' END AS resolution_method,
         coalesce(total_task_duration_ms, execution_duration_ms, 0) AS compute_ms
  FROM query_history
  WHERE execution_status = 'FINISHED' AND compute.warehouse_id IS NOT NULL
    AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
t AS (
  SELECT tenant_key, warehouse_id, hr, resolution_method, count(*) AS queries,
         sum(compute_ms) AS tenant_compute_ms
  FROM q GROUP BY 1, 2, 3, 4
),
tot AS (SELECT warehouse_id, hr, sum(tenant_compute_ms) AS total FROM t GROUP BY 1, 2)
SELECT t.tenant_key, t.warehouse_id, t.hr AS query_hour, t.resolution_method, t.queries,
       CAST(t.tenant_compute_ms AS BIGINT) AS tenant_compute_ms,
       CAST(tot.total AS BIGINT) AS total_compute_ms_in_hour,
       CAST(t.tenant_compute_ms AS DOUBLE) / CAST(tot.total AS DOUBLE) * pools.hour_cost_usd AS allocated_cost_usd,
       CAST(t.tenant_compute_ms AS DOUBLE) / CAST(tot.total AS DOUBLE) * pools.hour_dbus AS allocated_dbus
FROM t JOIN tot ON t.warehouse_id = tot.warehouse_id AND t.hr = tot.hr
JOIN pools ON pools.warehouse_id = t.warehouse_id AND pools.hr = t.hr
WHERE tot.total <> 0
