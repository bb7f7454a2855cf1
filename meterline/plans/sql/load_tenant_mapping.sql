-- Hand-entered mappings that pass validation (DuckDB).
WITH r AS (SELECT DISTINCT * FROM tenant_key_mapping),
ok AS (
  SELECT row_number() OVER () AS rid, * FROM r
  WHERE principal_name IS NOT NULL AND principal_type IS NOT NULL AND tenant_id IS NOT NULL
    AND effective_from IS NOT NULL AND (effective_to IS NULL OR effective_to > effective_from)
),
bad AS (
  SELECT DISTINCT a.rid FROM ok a JOIN ok b ON a.principal_name = b.principal_name AND a.rid <> b.rid
   AND a.effective_from < coalesce(b.effective_to, DATE '9999-12-31')
   AND b.effective_from < coalesce(a.effective_to, DATE '9999-12-31')
)
SELECT principal_name, principal_type, tenant_id, tenant_name, effective_from, effective_to, notes
FROM ok WHERE rid NOT IN (SELECT rid FROM bad)
