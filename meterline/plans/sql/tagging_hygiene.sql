-- Check 2: usage rows by attribution tier (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE usage_date BETWEEN DATE '2025-03-02' AND DATE '2025-04-01'
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
c AS (
  SELECT CASE WHEN custom_tags['tenant'] IS NOT NULL THEN 'TAG'
              WHEN identity_metadata.run_as IS NOT NULL THEN 'IDENTITY_FALLBACK'
              ELSE 'UNATTRIBUTABLE' END AS resolution_status,
         count(*) AS row_count, CAST(round(sum(usage_quantity), 2) AS DECIMAL(38,2)) AS total_dbus
  FROM u GROUP BY 1
)
SELECT resolution_status, row_count, total_dbus,
       round(100.0 * row_count / sum(row_count) OVER (), 2) AS pct_rows
FROM c
