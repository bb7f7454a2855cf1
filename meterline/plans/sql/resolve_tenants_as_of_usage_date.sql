-- Tenant per usage record by the mapping valid on its date (DuckDB).
WITH u AS (
  SELECT * FROM billing_usage WHERE TRUE
  QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1
),
m AS (SELECT DISTINCT principal_name, tenant_id, effective_from, effective_to FROM tenant_key_mapping),
j AS (
  SELECT DISTINCT u.usage_record_id, m.tenant_id
  FROM u JOIN m ON m.principal_name = u.identity_metadata.run_as
   AND m.effective_from <= u.usage_date AND (m.effective_to IS NULL OR u.usage_date < m.effective_to)
)
SELECT u.usage_record_id, u.usage_date, u.identity_metadata.run_as AS run_as_principal,
       coalesce(u.custom_tags['tenant'], j.tenant_id, u.identity_metadata.run_as, 'Unattributable') AS tenant_key,
       CASE WHEN u.custom_tags['tenant'] IS NOT NULL THEN 'TAG' WHEN j.tenant_id IS NOT NULL THEN 'MAPPING'
            WHEN u.identity_metadata.run_as IS NOT NULL THEN 'FALLBACK_IDENTITY' ELSE 'UNATTRIBUTABLE' END AS resolution_method
FROM u LEFT JOIN j ON j.usage_record_id = u.usage_record_id
