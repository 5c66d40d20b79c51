-- The silver rows that the deliveries give.
-- Uses: accepted_deliveries
SELECT
  *, coalesce(greatest(cpu_usage, memory_usage) > 90, false) AS is_high_utilization,
  timestamp::DATE AS metric_date, hour(timestamp) AS hour_of_day
FROM accepted_deliveries
WHERE server_id IS NOT NULL AND timestamp IS NOT NULL
  AND least(cpu_usage, memory_usage, disk_io, network_in, network_out, 0) >= 0
  AND greatest(cpu_usage, memory_usage, 0) <= 100
  AND NOT isnan(greatest(disk_io, network_in, network_out, 0))
