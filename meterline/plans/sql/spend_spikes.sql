-- Days of unusually high spend per workspace and product (DuckDB).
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
daily AS (SELECT workspace_id, billing_origin_product, usage_date, sum(cost) AS cost FROM priced GROUP BY ALL),
filled AS (
  SELECT s.workspace_id, s.billing_origin_product, CAST(d.day AS DATE) AS usage_date, coalesce(cost, 0) AS cost
  FROM (SELECT DISTINCT workspace_id, billing_origin_product FROM daily) s
  CROSS JOIN (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS day) d
  LEFT JOIN daily ON daily.workspace_id = s.workspace_id AND daily.billing_origin_product = s.billing_origin_product AND daily.usage_date = CAST(d.day AS DATE)
),
judged AS (
  SELECT *, count(*) OVER w AS days, avg(cost) OVER w AS mean, stddev_samp(cost) OVER w AS deviation FROM filled
  WINDOW w AS (PARTITION BY workspace_id, billing_origin_product ORDER BY usage_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT usage_date, workspace_id, billing_origin_product, cost AS cost_usd, mean AS baseline_usd, cost - mean AS excess_usd
FROM judged WHERE days = 28 AND cost - mean > 3 * deviation AND cost - mean > 1
