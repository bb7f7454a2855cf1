-- Allocated cost per query source and day (DuckDB).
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
tot AS (SELECT wid, hr, sum(compute_ms) AS total FROM q GROUP BY 1, 2),
costs AS (
  SELECT q.*, coalesce(q.query_tags['tenant'], q.executed_by) AS tenant_key,
         CASE WHEN tot.total = 0 THEN 0.0
              ELSE CAST(q.compute_ms AS DOUBLE) / CAST(tot.total AS DOUBLE) * pools.hour_cost_usd END AS dollars,
         CASE WHEN tot.total = 0 THEN 0.0
              ELSE CAST(q.compute_ms AS DOUBLE) / CAST(tot.total AS DOUBLE) * CAST(pools.hour_dbus AS DOUBLE) END AS dbus
  FROM q JOIN tot ON q.wid = tot.wid AND q.hr = tot.hr
  JOIN pools ON pools.warehouse_id = q.wid AND pools.usage_hour = q.hr
)
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS query_date,
       CASE WHEN query_source.job_info.job_id IS NOT NULL THEN 'JOB'
            WHEN query_source.dashboard_id IS NOT NULL THEN 'DASHBOARD'
            WHEN query_source.notebook_id IS NOT NULL THEN 'NOTEBOOK'
            WHEN query_source.genie_space_id IS NOT NULL THEN 'GENIE'
            WHEN query_source.alert_id IS NOT NULL THEN 'ALERT'
            WHEN query_source.sql_query_id IS NOT NULL THEN 'SAVED_QUERY'
            ELSE 'DIRECT' END AS query_source_type,
       coalesce(query_source.job_info.job_id, query_source.dashboard_id, query_source.notebook_id,
                query_source.genie_space_id, query_source.alert_id, query_source.sql_query_id) AS query_source_id,
       count(*) AS statements, sum(dollars) AS dollars, sum(dbus) AS dbus
FROM costs GROUP BY 1, 2, 3
