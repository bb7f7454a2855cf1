-- Latest state of each warehouse per workspace (DuckDB).
WITH wh AS (
  SELECT * FROM warehouses
  QUALIFY row_number() OVER (PARTITION BY workspace_id, warehouse_id
    ORDER BY change_time DESC, warehouse_size DESC NULLS LAST, warehouse_name DESC NULLS LAST,
             warehouse_type DESC NULLS LAST) = 1
)
SELECT workspace_id, warehouse_id, warehouse_name, warehouse_type, warehouse_size, change_time, delete_time,
       CASE WHEN delete_time IS NOT NULL THEN 'Deleted' ELSE 'Active' END AS wh_status,
       warehouse_name || ' (id:' || warehouse_id || ')' AS warehouse_label
FROM wh
