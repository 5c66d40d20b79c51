-- The hourly panel of every request.
-- Uses: dated_selections, hourly_metrics
SELECT
  selection_id, server_type, hour_of_day,
  avg(avg_cpu_usage) AS avg_cpu, avg(avg_memory_usage) AS avg_memory, avg(avg_disk_io) AS avg_disk_io,
  sum(total_network_in) AS total_net_in, sum(total_network_out) AS total_net_out
FROM dated_selections JOIN hourly_metrics ON selected_date = metric_date
WHERE if(server_types IS NULL, server_type IS NOT NULL, server_types = [] OR list_contains(server_types, server_type))
  AND if(locations IS NULL, location IS NOT NULL, locations = [] OR list_contains(locations, location))
GROUP BY ALL
