-- Per SQL warehouse: DBU cost plus estimated VM and idle VM cost at 2 USD per node-hour (DuckDB).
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
wc AS (
  SELECT u.usage_metadata.warehouse_id AS warehouse_id,
         CAST(sum(u.usage_quantity) AS DECIMAL(38,6)) AS total_dbus,
         sum(CAST(u.usage_quantity AS DOUBLE) * CAST(coalesce(p.unit_px, 0) AS DOUBLE)) AS cost,
         count(DISTINCT date_trunc('hour', u.usage_end_time AT TIME ZONE 'UTC')) AS billed_hours
  FROM u LEFT JOIN p ON u.sku_name = p.sku_name AND u.usage_unit = p.usage_unit
    AND u.usage_end_time BETWEEN p.price_start_time AND p.price_end_time
  GROUP BY 1
),
qa AS (
  SELECT wid AS warehouse_id, count(DISTINCT hr) AS active_query_hours FROM (
    SELECT compute.warehouse_id AS wid, date_trunc('hour', start_time AT TIME ZONE 'UTC') AS hr
    FROM query_history
    WHERE execution_status = 'FINISHED' AND compute.warehouse_id IS NOT NULL
      AND CAST(start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  ) GROUP BY 1
),
wh AS (
  SELECT *, CASE warehouse_size WHEN '2X-Small' THEN 2 WHEN 'X-Small' THEN 3 WHEN 'Small' THEN 5
              WHEN 'Medium' THEN 9 WHEN 'Large' THEN 17 WHEN 'X-Large' THEN 35 WHEN '2X-Large' THEN 67
              WHEN '3X-Large' THEN 131 WHEN '4X-Large' THEN 259 ELSE 3 END AS nodes
  FROM warehouses
  QUALIFY row_number() OVER (PARTITION BY workspace_id, warehouse_id
    ORDER BY change_time DESC, warehouse_size DESC NULLS LAST, warehouse_name DESC NULLS LAST,
             warehouse_type DESC NULLS LAST) = 1
),
j AS (
  SELECT wc.*, wh.warehouse_name AS wname, wh.warehouse_type AS wtype, wh.warehouse_size AS wsize,
         CAST(coalesce(wh.nodes, 3) AS INTEGER) AS node_count,
         CAST(coalesce(qa.active_query_hours, 0) AS BIGINT) AS active_query_hours,
         coalesce(wh.warehouse_type, 'CLASSIC') NOT LIKE '%SERVERLESS%' AS charged
  FROM wc LEFT JOIN wh ON wc.warehouse_id = wh.warehouse_id
  LEFT JOIN qa ON wc.warehouse_id = qa.warehouse_id
)
SELECT warehouse_id, coalesce(wname, warehouse_id) AS warehouse_name,
       coalesce(wtype, 'Unknown') AS warehouse_type, coalesce(wsize, 'Unknown') AS warehouse_size,
       node_count, total_dbus, round(cost, 2) AS dbu_cost_usd, CAST(billed_hours AS BIGINT) AS billed_hours,
       active_query_hours,
       CAST(greatest(billed_hours - active_query_hours, 0) AS BIGINT) AS estimated_idle_hours,
       CASE WHEN charged THEN round(node_count * 2.0 * billed_hours, 2) ELSE 0.0 END AS estimated_vm_cost_usd,
       CASE WHEN charged THEN round(node_count * 2.0 * greatest(billed_hours - active_query_hours, 0), 2)
            ELSE 0.0 END AS estimated_idle_vm_cost_usd,
       round(cost + CASE WHEN charged THEN node_count * 2.0 * billed_hours ELSE 0.0 END, 2) AS total_estimated_cost_usd,
       CASE WHEN coalesce(wtype, '') LIKE '%SERVERLESS%' THEN 'Serverless (no idle VM cost)'
            ELSE 'Classic/Pro (idle VM cost accrues)' END AS cost_model_label
FROM j
