-- Every server-day with the colours of the three gauges.
-- Uses: server_health
SELECT
  server_id, server_name, server_type, location, metric_date, server_health_score, avg_daily_cpu, avg_daily_memory,
  CASE WHEN score >= 80 THEN 'green' WHEN score >= 50 THEN 'orange' WHEN score < 50 THEN 'red' END AS health_band,
  CASE WHEN cpu >= 80 THEN 'red' WHEN cpu >= 50 THEN 'orange' WHEN cpu < 50 THEN 'green' END AS cpu_band,
  CASE WHEN memory >= 80 THEN 'red' WHEN memory >= 50 THEN 'orange' WHEN memory < 50 THEN 'green' END AS memory_band
FROM (
  SELECT *, round(server_health_score, 9) AS score, round(avg_daily_cpu, 9) AS cpu, round(avg_daily_memory, 9) AS memory
  FROM server_health
)
