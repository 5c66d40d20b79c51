-- Load and high utilization per location and server type of the default selection.
-- Uses: valid_readings
SELECT
  location, server_type, avg(cpu_usage) AS avg_cpu, avg(memory_usage) AS avg_memory,
  count(*) FILTER (is_high_utilization) AS high_util_count, 100 * avg(is_high_utilization::INT) AS high_util_pct
FROM valid_readings
WHERE metric_date = (SELECT max(metric_date) FROM valid_readings) AND server_type || location IS NOT NULL
GROUP BY ALL
