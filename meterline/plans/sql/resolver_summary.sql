-- Resolved usage rows per tier over the trailing window (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE usage_date BETWEEN DATE '2025-03-02' AND DATE '2025-04-01'
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
m AS (SELECT * FROM tenant_key_mapping WHERE effective_to IS NULL OR effective_to > DATE '2025-04-01'),
r AS (
  SELECT CASE WHEN u.custom_tags['tenant'] IS NOT NULL THEN 'TAG'
              WHEN m.tenant_id IS NOT NULL THEN 'MAPPING'
              WHEN u.identity_metadata.run_as IS NOT NULL THEN 'FALLBACK_IDENTITY'
              ELSE 'UNATTRIBUTABLE' END AS resolution_method, u.usage_quantity
  FROM u LEFT JOIN m ON m.principal_name = u.identity_metadata.run_as
),
c AS (SELECT resolution_method, count(*) AS row_count, CAST(sum(usage_quantity) AS DECIMAL(38,6)) AS total_dbus FROM r GROUP BY 1)
SELECT resolution_method, row_count, total_dbus, round(100.0 * row_count / sum(row_count) OVER (), 2) AS pct_rows FROM c
