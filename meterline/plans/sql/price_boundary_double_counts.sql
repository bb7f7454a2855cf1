-- Usage records priced twice on a price change (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE TRUE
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
)
SELECT usage_record_id, sku_name, usage_end_time, CAST(count(*) AS INTEGER) AS matches,
       sum(cost) - arg_max(cost, price_start_time) AS excess_cost_usd
FROM priced WHERE is_priced GROUP BY 1, 2, 3 HAVING count(*) >= 2
