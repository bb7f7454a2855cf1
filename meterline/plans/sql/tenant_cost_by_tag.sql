-- Monthly spend by tenant tag with the tail beyond the ten costliest tenants folded (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage
  WHERE usage_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
p AS (
  SELECT sku_name, usage_unit, price_start_time,
         coalesce(price_end_time, TIMESTAMPTZ '2025-04-02 00:00:00+00') AS price_end_time,
         pricing.effective_list."default" AS unit_px
  FROM list_prices WHERE currency_code = 'USD'
),
priced AS (
  SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS time_key,
         coalesce(u.custom_tags['tenant'], 'Untagged') AS tenant,
         CASE WHEN u.custom_tags['tenant'] IS NOT NULL THEN 1 ELSE 0 END AS is_tagged,
         u.usage_quantity AS qty,
         CAST(u.usage_quantity AS DOUBLE) * CAST(coalesce(p.unit_px, 0) AS DOUBLE) AS cost
  FROM u LEFT JOIN p ON u.sku_name = p.sku_name AND u.usage_unit = p.usage_unit
    AND u.usage_end_time BETWEEN p.price_start_time AND p.price_end_time
),
ranked AS (
  SELECT tenant, row_number() OVER (ORDER BY sum(cost) DESC, tenant ASC) AS rk
  FROM priced GROUP BY tenant
)
SELECT time_key, CASE WHEN r.rk <= 10 THEN priced.tenant ELSE 'Other (not top-N)' END AS tenant,
       is_tagged, sum(cost) AS cost_usd, CAST(sum(qty) AS DECIMAL(38,6)) AS dbus,
       'TAG' AS tag_resolution_method
FROM priced JOIN ranked r ON priced.tenant = r.tenant
GROUP BY 1, 2, 3
