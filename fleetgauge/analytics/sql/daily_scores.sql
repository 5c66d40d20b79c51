-- The health score per server and day, whatever its labels.
-- Uses: valid_readings
SELECT
  server_id, metric_date,
  100 - 0.4 * avg(cpu_usage) - 0.4 * avg(memory_usage) - 20 * avg(is_high_utilization::INT) AS health_score
FROM valid_readings
GROUP BY ALL
