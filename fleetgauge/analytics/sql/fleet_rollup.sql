-- Every subtotal by location, server type and date.
-- Uses: valid_readings
SELECT
  grouping(location) = 1 AS all_locations, grouping(server_type) = 1 AS all_types,
  grouping(metric_date) = 1 AS all_dates, location, server_type, metric_date,
  count(DISTINCT server_id) AS num_servers, count(*) AS readings,
  avg(cpu_usage) AS avg_cpu_usage, avg(memory_usage) AS avg_memory_usage,
  sum(network_in) AS total_network_in, sum(network_out) AS total_network_out,
  100 * avg(is_high_utilization::INT) AS high_utilization_percentage
FROM valid_readings
GROUP BY CUBE (location, server_type, metric_date)
HAVING count(*) > 0
