-- Valid usage records, one per record id (DuckDB).
SELECT * FROM billing_usage
WHERE usage_record_id IS NOT NULL AND sku_name IS NOT NULL AND usage_unit IS NOT NULL
  AND usage_quantity IS NOT NULL AND usage_start_time IS NOT NULL AND usage_end_time IS NOT NULL
  AND usage_date IS NOT NULL AND usage_end_time >= usage_start_time
QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
