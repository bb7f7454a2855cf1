-- USD price intervals with open ends closed the day after as_of (DuckDB).
WITH p AS (
  SELECT sku_name, usage_unit, price_start_time,
         coalesce(price_end_time, TIMESTAMPTZ '2025-04-02 00:00:00+00') AS price_end_time,
         pricing.effective_list."default" AS unit_px
  FROM list_prices WHERE currency_code = 'USD'
)
SELECT sku_name, usage_unit, price_start_time, price_end_time, CAST(unit_px AS DECIMAL(38,18)) AS unit_px FROM p
