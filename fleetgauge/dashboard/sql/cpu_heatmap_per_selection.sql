-- Every cell of the heatmap of every request.
-- Uses: dated_selections, valid_readings
WITH cells AS (
  SELECT selection_id, location, server_type, count(*) AS readings, avg(cpu_usage) AS avg_cpu
  FROM dated_selections JOIN valid_readings ON selected_date = metric_date
  WHERE if(server_types IS NULL, server_type IS NOT NULL, server_types = [] OR list_contains(server_types, server_type))
    AND if(locations IS NULL, location IS NOT NULL, locations = [] OR list_contains(locations, location))
  GROUP BY ALL
),
grid AS (
  SELECT DISTINCT selection_id, down.location, across.server_type
  FROM cells AS down JOIN cells AS across USING (selection_id)
)
SELECT
  grid.selection_id,
  dense_rank() OVER (PARTITION BY grid.selection_id ORDER BY grid.location NULLS FIRST) AS row_position,
  dense_rank() OVER (PARTITION BY grid.selection_id ORDER BY grid.server_type NULLS FIRST) AS column_position,
  grid.location, grid.server_type, coalesce(readings, 0) AS readings, avg_cpu
FROM grid LEFT JOIN cells ON grid.selection_id = cells.selection_id
  AND grid.location IS NOT DISTINCT FROM cells.location AND grid.server_type IS NOT DISTINCT FROM cells.server_type
