-- Monthly spend change per tenant (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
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
m AS (
  SELECT coalesce(custom_tags['tenant'], 'Untagged') AS tenant, CAST(date_trunc('month', usage_date) AS DATE) AS month,
         sum(cost) AS cost FROM priced GROUP BY 1, 2
),
grid AS (
  SELECT t.tenant, CAST(g.d AS DATE) AS month
  FROM (SELECT DISTINCT tenant FROM m) t,
       generate_series(DATE '2025-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) g(d)
),
f AS (
  SELECT grid.tenant, grid.month, coalesce(m.cost, 0.0) AS cost_usd
  FROM grid LEFT JOIN m ON m.tenant = grid.tenant AND m.month = grid.month
)
SELECT tenant, month, cost_usd, lag(cost_usd) OVER (PARTITION BY tenant ORDER BY month) AS prev_cost_usd,
       round(100.0 * (cost_usd - lag(cost_usd) OVER (PARTITION BY tenant ORDER BY month))
             / nullif(lag(cost_usd) OVER (PARTITION BY tenant ORDER BY month), 0), 2) AS change_pct
FROM f
