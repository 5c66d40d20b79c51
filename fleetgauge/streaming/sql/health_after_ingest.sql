-- Daily server health over the stored readings and the waiting deliveries together.
-- Uses: valid_readings, valid_deliveries
SELECT
  server_id, server_name, server_type, location, metric_date,
  count(*) AS total_metrics,
  count(*) FILTER (is_high_utilization) AS high_utilization_minutes,
  100 - 0.4 * avg(cpu_usage) - 0.4 * avg(memory_usage) - 20 * avg(is_high_utilization::INT) AS server_health_score
FROM (FROM valid_readings UNION ALL BY NAME FROM valid_deliveries)
GROUP BY ALL
