-- Proposed tenant of each principal without an active mapping (DuckDB).
WITH u AS (SELECT * FROM billing_usage QUALIFY row_number() OVER (PARTITION BY usage_record_id) = 1),
q AS (SELECT * FROM query_history QUALIFY row_number() OVER (PARTITION BY statement_id) = 1),
evidence AS (
  SELECT identity_metadata.run_as AS principal_name, nullif(lower(trim(custom_tags['tenant'])), '') AS tenant_id FROM u
  UNION ALL SELECT executed_by, nullif(lower(trim(query_tags['tenant'])), '') FROM q
),
votes AS (
  SELECT principal_name, tenant_id, count(*) AS n FROM evidence
  WHERE principal_name IS NOT NULL AND principal_name NOT IN (SELECT principal_name FROM tenant_key_mapping WHERE effective_to IS NULL OR effective_to > DATE '2025-04-01')
  GROUP BY ALL
),
best AS (
  SELECT * FROM votes WHERE tenant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY principal_name ORDER BY n DESC, tenant_id) = 1
)
SELECT v.principal_name, any_value(best.tenant_id) AS tenant_id, CAST(coalesce(any_value(best.n), 0) AS BIGINT) AS supporting_rows,
       CAST(coalesce(sum(v.n) FILTER (v.tenant_id IS NOT NULL), 0) AS BIGINT) AS tagged_rows,
       CAST(coalesce(sum(v.n) FILTER (v.tenant_id IS NULL), 0) AS BIGINT) AS untagged_rows
FROM votes v LEFT JOIN best ON best.principal_name = v.principal_name GROUP BY 1
