-- Distribution of usage arrival lag in days (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE TRUE
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
l AS (
  SELECT CAST(ingestion_date - usage_date AS INTEGER) AS lag_days, count(*) AS records,
         CAST(sum(usage_quantity) AS DECIMAL(38,6)) AS quantity
  FROM u GROUP BY 1
)
SELECT lag_days, records, quantity, round(100.0 * records / sum(records) OVER (), 2) AS pct_records,
       round(100.0 * sum(records) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(records) OVER (), 2) AS cumulative_pct_records
FROM l
