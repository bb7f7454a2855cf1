-- Warehouse ids present in more than one workspace (DuckDB).
SELECT warehouse_id, count(DISTINCT workspace_id) AS workspaces FROM warehouses
GROUP BY 1 HAVING count(DISTINCT workspace_id) >= 2
