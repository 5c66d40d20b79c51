-- Load and traffic per server and hour.
-- Uses: valid_readings
SELECT
  server_id, server_name, server_type, location, metric_date, hour_of_day,
  count(*) AS num_metrics,
  avg(cpu_usage) AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage,
  avg(memory_usage) AS avg_memory_usage, max(memory_usage) AS max_memory_usage,
  avg(disk_io) AS avg_disk_io,
  sum(network_in) AS total_network_in, sum(network_out) AS total_network_out,
  count(*) FILTER (is_high_utilization) AS high_utilization_count
FROM valid_readings
GROUP BY ALL
