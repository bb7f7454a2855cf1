-- Identity-fallback spend per unmapped principal, ranked by cost (DuckDB).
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
m AS (SELECT DISTINCT principal_name FROM tenant_key_mapping
      WHERE effective_to IS NULL OR effective_to > DATE '2025-04-01'),
f AS (
  SELECT * FROM priced
  WHERE custom_tags['tenant'] IS NULL AND identity_metadata.run_as IS NOT NULL
    AND identity_metadata.run_as NOT IN (SELECT principal_name FROM m)
)
SELECT identity_metadata.run_as AS principal, count(DISTINCT usage_record_id) AS records,
       sum(cost) AS cost_usd, CAST(sum(usage_quantity) AS DECIMAL(38,6)) AS dbus,
       CAST(row_number() OVER (ORDER BY sum(cost) DESC, identity_metadata.run_as) AS INTEGER) AS cost_rank
FROM f GROUP BY 1
