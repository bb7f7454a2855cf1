-- SQL warehouse usage priced at current list rates, per currency (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
)
SELECT u.usage_record_id, u.sku_name, u.usage_unit, lp.currency_code, u.usage_quantity,
       CAST(lp.pricing.effective_list."default" AS DECIMAL(38,18)) AS unit_px,
       CAST(u.usage_quantity AS DOUBLE) * CAST(lp.pricing.effective_list."default" AS DOUBLE) AS cost_at_current_rate
FROM u JOIN list_prices lp ON u.sku_name = lp.sku_name AND u.usage_unit = lp.usage_unit
WHERE lp.price_end_time IS NULL
