-- The first, last, lowest and highest CPU reading of each server-hour.
-- Uses: valid_readings
SELECT
  server_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings,
  min(timestamp) AS first_at, first(cpu_usage ORDER BY timestamp, cpu_usage) AS first_cpu,
  max(timestamp) AS last_at, last(cpu_usage ORDER BY timestamp, cpu_usage) AS last_cpu,
  first(timestamp ORDER BY cpu_usage, timestamp) AS min_at, min(cpu_usage) AS min_cpu,
  first(timestamp ORDER BY cpu_usage DESC, timestamp) AS max_at, max(cpu_usage) AS max_cpu
FROM valid_readings
WHERE cpu_usage IS NOT NULL
GROUP BY ALL
