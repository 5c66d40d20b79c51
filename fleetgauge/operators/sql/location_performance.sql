-- Server count, load and traffic per location, server type and day.
-- Uses: valid_readings
SELECT
  location, server_type, metric_date,
  count(DISTINCT server_id) AS num_servers,
  avg(cpu_usage) AS avg_cpu_usage, avg(memory_usage) AS avg_memory_usage, avg(disk_io) AS avg_disk_io,
  sum(network_in) AS total_network_in, sum(network_out) AS total_network_out,
  count(*) FILTER (is_high_utilization) AS high_utilization_count,
  100 * avg(is_high_utilization::INT) AS high_utilization_percentage
FROM valid_readings
GROUP BY ALL
