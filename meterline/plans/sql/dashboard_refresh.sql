-- The dashboard's spend pages by week (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
p AS (
  SELECT sku_name, usage_unit, price_start_time, coalesce(price_end_time, TIMESTAMPTZ '2025-04-02 00:00:00+00') AS price_end_time,
         CAST(coalesce(pricing.effective_list."default", 0) AS DOUBLE) AS px
  FROM list_prices WHERE currency_code = 'USD'
),
priced AS (
  SELECT u.*, CAST(u.usage_quantity AS DOUBLE) * coalesce(p.px, 0) AS cost
  FROM u LEFT JOIN p ON u.sku_name = p.sku_name AND u.usage_unit = p.usage_unit AND u.usage_end_time BETWEEN p.price_start_time AND p.price_end_time
),
pages AS (
  SELECT 'Cost Overview' AS page, sku_name AS label, usage_date, cost, usage_quantity FROM priced
  UNION ALL SELECT 'Cost by Tenant', coalesce(custom_tags['tenant'], 'Untagged'), usage_date, cost, usage_quantity FROM priced
  UNION ALL SELECT 'Workspace Segmentation', workspace_id, usage_date, cost, usage_quantity FROM priced
  UNION ALL SELECT 'Warehouse Monitoring', usage_metadata.warehouse_id, usage_date, cost, usage_quantity FROM priced
            WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL
)
SELECT page, CAST(date_trunc('week', usage_date) AS DATE) AS time_key, label, sum(cost) AS cost_usd, CAST(sum(usage_quantity) AS DECIMAL(38,6)) AS dbus
FROM pages GROUP BY ALL
