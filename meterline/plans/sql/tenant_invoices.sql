-- Invoices per tenant and month of arrival (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage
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
)
SELECT CAST(date_trunc('month', ingestion_date) AS DATE) AS invoice_month, coalesce(custom_tags['tenant'], 'Untagged') AS tenant,
       coalesce(sum(cost) FILTER (date_trunc('month', usage_date) >= date_trunc('month', ingestion_date)), 0) AS current_usd,
       coalesce(sum(cost) FILTER (date_trunc('month', usage_date) < date_trunc('month', ingestion_date)), 0) AS adjustment_usd,
       sum(cost) AS total_usd
FROM priced GROUP BY ALL
