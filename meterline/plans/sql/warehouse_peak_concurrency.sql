-- Most statements in progress at once per warehouse and day (DuckDB).
WITH q AS (
  SELECT compute.warehouse_id AS warehouse_id, start_time AT TIME ZONE 'UTC' AS s, end_time AT TIME ZONE 'UTC' AS e
  FROM query_history WHERE compute.warehouse_id IS NOT NULL AND end_time > start_time
  QUALIFY row_number() OVER (PARTITION BY statement_id) = 1
),
pieces AS (
  SELECT warehouse_id, CAST(d AS DATE) AS day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS d FROM q)
  WHERE e > d
),
points AS (
  SELECT warehouse_id, day, moment, sum(change) AS change, sum(opened) AS opened
  FROM (SELECT warehouse_id, day, s AS moment, 1 AS change, 1 AS opened FROM pieces UNION ALL SELECT warehouse_id, day, e, -1, 0 FROM pieces)
  GROUP BY ALL
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY warehouse_id, day ORDER BY moment) AS level FROM points)
SELECT warehouse_id, day, CAST(max(level) AS BIGINT) AS peak_statements, arg_min(moment, (-level, moment)) AS peak_at, CAST(sum(opened) AS BIGINT) AS statements
FROM levels GROUP BY warehouse_id, day
