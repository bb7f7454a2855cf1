-- Thirty-day linear-trend forecast of daily spend (DuckDB).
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
daily AS (
  SELECT CAST(d AS DATE) AS usage_date, coalesce(c.daily_cost, 0.0) AS daily_cost
  FROM generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY) g(d)
  LEFT JOIN (SELECT usage_date, sum(cost) AS daily_cost FROM priced GROUP BY 1) c ON c.usage_date = CAST(g.d AS DATE)
),
fit AS (
  SELECT regr_slope(daily_cost, CAST(usage_date - DATE '2025-01-01' AS DOUBLE)) AS b,
         regr_intercept(daily_cost, CAST(usage_date - DATE '2025-01-01' AS DOUBLE)) AS a
  FROM daily
)
SELECT CAST(g.d AS DATE) AS forecast_date,
       greatest(fit.a + fit.b * CAST(CAST(g.d AS DATE) - DATE '2025-01-01' AS DOUBLE), 0.0) AS forecast_cost
FROM generate_series(DATE '2025-04-01', DATE '2025-04-30', INTERVAL 1 DAY) g(d), fit
