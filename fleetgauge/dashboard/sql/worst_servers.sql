-- The twenty least healthy server-days of the default selection.
-- Uses: server_health
SELECT
  position, server_name, server_type, location,
  server_health_score, avg_daily_cpu, avg_daily_memory, high_utilization_percentage,
  row_number() OVER (ORDER BY server_health_score IS NULL, position) AS bar_position
FROM (
  SELECT *, row_number() OVER (
    ORDER BY round(server_health_score, 9) NULLS FIRST, server_name NULLS FIRST, server_id, server_type, location
  ) AS position
  FROM server_health
  WHERE metric_date = (SELECT max(metric_date) FROM server_health) AND server_type || location IS NOT NULL
)
WHERE position <= 20
