-- Check 1: trailing-30-day SQL warehouse spend at current prices (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date BETWEEN DATE '2025-03-02' AND DATE '2025-04-01'
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
)
SELECT 'billing_total_sql_warehouses' AS check_label,
       CAST(round(sum(u.usage_quantity * p.pricing.effective_list."default"), 2) AS DOUBLE) AS cost_usd
FROM u JOIN list_prices p ON u.sku_name = p.sku_name AND u.usage_unit = p.usage_unit
WHERE p.price_end_time IS NULL
