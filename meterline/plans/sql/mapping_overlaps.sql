-- Principals with overlapping or future-dated mappings (DuckDB).
WITH r AS (SELECT DISTINCT * FROM tenant_key_mapping),
ne AS (SELECT * FROM r WHERE effective_to IS NULL OR effective_to > effective_from),
o AS (
  SELECT DISTINCT a.principal_name FROM ne a JOIN ne b ON a.principal_name = b.principal_name
   AND (a.principal_type, a.tenant_id, a.tenant_name, a.effective_from, a.effective_to, a.notes)
       IS DISTINCT FROM (b.principal_type, b.tenant_id, b.tenant_name, b.effective_from, b.effective_to, b.notes)
   AND a.effective_from < coalesce(b.effective_to, DATE '9999-12-31')
   AND b.effective_from < coalesce(a.effective_to, DATE '9999-12-31')
),
s AS (
  SELECT principal_name,
         count(*) FILTER (WHERE effective_to IS NULL OR effective_to > DATE '2025-04-01') AS active_rows,
         bool_or((effective_to IS NULL OR effective_to > DATE '2025-04-01') AND effective_from > DATE '2025-04-01') AS future
  FROM r GROUP BY 1
)
SELECT s.principal_name, s.active_rows, o.principal_name IS NOT NULL AS overlapping, s.future
FROM s LEFT JOIN o ON o.principal_name = s.principal_name
WHERE o.principal_name IS NOT NULL OR s.future
