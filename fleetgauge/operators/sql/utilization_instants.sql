-- One row per server and timestamp, high if any of its readings is.
-- Uses: valid_readings
SELECT
  server_id, timestamp, bool_or(is_high_utilization) AS is_high,
  max(cpu_usage) AS peak_cpu, max(memory_usage) AS peak_memory
FROM valid_readings
GROUP BY ALL
