-- The runs of at least three reporting hours in which one of a server's metrics has no value.
-- Uses: valid_readings
WITH hours AS (
  SELECT server_id, metric_name, date_trunc('hour', timestamp) AS hour_start, count(x) AS present
  FROM valid_readings
  UNPIVOT INCLUDE NULLS (x FOR metric_name IN (cpu_usage, memory_usage, disk_io, network_in, network_out))
  GROUP BY ALL
),
compared AS (
  SELECT
    *,
    lag(present) OVER series = 0 AND hour_start <= lag(hour_start) OVER series + INTERVAL 3 HOUR AS continues,
    lead(hour_start) OVER series IS NULL AS is_last
  FROM hours
  WINDOW series AS (PARTITION BY server_id, metric_name ORDER BY hour_start)
),
started AS (
  SELECT
    *,
    max(if(continues, NULL, hour_start)) OVER (PARTITION BY server_id, metric_name ORDER BY hour_start) AS outage_start
  FROM compared
  WHERE present = 0
)
SELECT
  server_id, metric_name, outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end,
  count(*) AS reporting_hours, bool_or(is_last) AS is_ongoing
FROM started
GROUP BY server_id, metric_name, outage_start
HAVING count(*) >= 3
