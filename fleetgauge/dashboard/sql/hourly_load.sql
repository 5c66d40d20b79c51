-- Load and traffic per server type and hour of the default selection.
-- Uses: hourly_metrics
SELECT
  server_type, hour_of_day,
  avg(avg_cpu_usage) AS avg_cpu, avg(avg_memory_usage) AS avg_memory, avg(avg_disk_io) AS avg_disk_io,
  sum(total_network_in) AS total_net_in, sum(total_network_out) AS total_net_out
FROM hourly_metrics
WHERE metric_date = (SELECT max(metric_date) FROM hourly_metrics) AND server_type || location IS NOT NULL
GROUP BY ALL
