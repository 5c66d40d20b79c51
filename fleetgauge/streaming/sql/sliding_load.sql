-- Each location's load in 15-minute windows that start every five minutes.
-- Uses: valid_readings
SELECT
  location, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
  count(*) AS readings, count(*) FILTER (is_high_utilization) AS high_readings,
  avg(cpu_usage) AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage, avg(memory_usage) AS avg_memory_usage
FROM (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
  FROM valid_readings
)
GROUP BY location, window_start
