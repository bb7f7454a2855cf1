-- Mapped principals that match usage only after trimming and case-folding (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE identity_metadata.run_as IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
ids AS (SELECT identity_metadata.run_as AS run_as, count(*) AS usage_records FROM u GROUP BY 1),
names AS (SELECT DISTINCT principal_name FROM tenant_key_mapping),
unmatched AS (SELECT principal_name FROM names WHERE principal_name NOT IN (SELECT run_as FROM ids))
SELECT n.principal_name, i.run_as, i.usage_records
FROM unmatched n JOIN ids i ON lower(trim(n.principal_name)) = lower(trim(i.run_as))
