-- The mean usage and log volumes of every server that has all five.
-- Uses: valid_readings
SELECT
  server_id, avg(cpu_usage) AS avg_cpu, avg(memory_usage) AS avg_memory,
  avg(ln(1 + disk_io)) FILTER (isfinite(disk_io)) AS log_disk,
  avg(ln(1 + network_in)) FILTER (isfinite(network_in)) AS log_in,
  avg(ln(1 + network_out)) FILTER (isfinite(network_out)) AS log_out
FROM valid_readings
GROUP BY server_id
HAVING avg_cpu + avg_memory + log_disk + log_in + log_out IS NOT NULL
