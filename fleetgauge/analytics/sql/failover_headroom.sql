-- The worst hour for losing each location, per server type and day.
-- Uses: valid_readings
WITH loads AS (
  SELECT
    server_id, server_type, location, metric_date, date_trunc('hour', timestamp) AS worst_hour, avg(cpu_usage) AS cpu
  FROM valid_readings
  WHERE cpu_usage IS NOT NULL AND server_type IS NOT NULL AND location IS NOT NULL
  GROUP BY ALL
),
failures AS (
  SELECT
    lost.location, server_type, metric_date, worst_hour,
    count(*) FILTER (loads.location = lost.location) AS lost_servers,
    count(*) FILTER (loads.location != lost.location) AS surviving_servers,
    sum(cpu) / nullif(surviving_servers, 0) AS projected_cpu
  FROM (SELECT DISTINCT location, server_type, worst_hour FROM loads) AS lost JOIN loads USING (server_type, worst_hour)
  GROUP BY lost.location, server_type, metric_date, worst_hour
)
SELECT *, coalesce(round(projected_cpu, 9) <= 90, false) AS can_absorb
FROM failures
QUALIFY 1 = row_number() OVER (
  PARTITION BY location, server_type, metric_date ORDER BY round(projected_cpu, 9) DESC NULLS FIRST, worst_hour)
