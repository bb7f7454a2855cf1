-- Monthly spend per resolved tenant and way of resolution (DuckDB).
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
resolved AS (
  SELECT priced.*, custom_tags['tenant'] AS tag, identity_metadata.run_as AS run_as, m.tenant_id
  FROM priced LEFT JOIN (SELECT * FROM tenant_key_mapping WHERE effective_to IS NULL OR effective_to > DATE '2025-04-01') m
  ON m.principal_name = identity_metadata.run_as
)
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS time_key, coalesce(tag, tenant_id, run_as, 'Unattributable') AS tenant_key,
       CASE WHEN tag IS NOT NULL THEN 'TAG' WHEN tenant_id IS NOT NULL THEN 'MAPPING' WHEN run_as IS NOT NULL THEN 'FALLBACK_IDENTITY' ELSE 'UNATTRIBUTABLE' END AS resolution_method,
       sum(cost) AS cost_usd, CAST(sum(usage_quantity) AS DECIMAL(38,6)) AS dbus
FROM resolved GROUP BY ALL
