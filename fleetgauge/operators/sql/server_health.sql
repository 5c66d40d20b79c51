-- Load, traffic and health score per server and day.
-- Uses: valid_readings
SELECT
  *, 100 - (0.4 * avg_daily_cpu + 0.4 * avg_daily_memory + 0.2 * high_utilization_percentage) AS server_health_score
FROM (
  SELECT
    server_id, server_name, server_type, location, metric_date,
    avg(cpu_usage) AS avg_daily_cpu, avg(memory_usage) AS avg_daily_memory,
    max(cpu_usage) AS peak_cpu, max(memory_usage) AS peak_memory,
    count(*) AS total_metrics,
    count(*) FILTER (is_high_utilization) AS high_utilization_minutes,
    100 * avg(is_high_utilization::INT) AS high_utilization_percentage,
    sum(network_in) AS daily_network_in, sum(network_out) AS daily_network_out
  FROM valid_readings
  GROUP BY ALL
)
