-- Monthly SQL warehouse spend per warehouse, workspace and SKU (DuckDB).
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
wh AS (
  SELECT * FROM warehouses
  QUALIFY row_number() OVER (PARTITION BY workspace_id, warehouse_id
    ORDER BY change_time DESC, warehouse_size DESC NULLS LAST, warehouse_name DESC NULLS LAST,
             warehouse_type DESC NULLS LAST) = 1
),
priced AS (
  SELECT u.usage_date, u.usage_metadata.warehouse_id AS wid, u.workspace_id AS ws, u.sku_name AS sku,
         u.usage_quantity AS qty,
         CAST(u.usage_quantity AS DOUBLE) * CAST(coalesce(p.unit_px, 0) AS DOUBLE) AS cost
  FROM u LEFT JOIN p ON u.sku_name = p.sku_name AND u.usage_unit = p.usage_unit
    AND u.usage_end_time BETWEEN p.price_start_time AND p.price_end_time
)
SELECT CAST(date_trunc('month', priced.usage_date) AS DATE) AS time_key,
       priced.wid AS warehouse_id,
       coalesce(wh.warehouse_name, priced.wid) AS warehouse_name,
       coalesce(wh.warehouse_type, 'Unknown') AS warehouse_type,
       coalesce(wh.warehouse_size, 'Unknown') AS warehouse_size,
       CASE WHEN wh.warehouse_id IS NULL THEN 'Unknown'
            WHEN wh.delete_time IS NOT NULL THEN 'Deleted' ELSE 'Active' END AS wh_status,
       priced.ws AS workspace_id, priced.sku AS sku_name,
       sum(priced.cost) AS cost_usd, CAST(sum(priced.qty) AS DECIMAL(38,6)) AS dbus
FROM priced LEFT JOIN wh ON priced.wid = wh.warehouse_id
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
