-- The messages whose CPU value is far from their server's stored history.
-- Uses: valid_readings, accepted_messages
WITH baselines AS (
  SELECT server_id, avg(cpu_usage) AS baseline_mean, stddev_samp(cpu_usage) AS deviation
  FROM valid_readings
  GROUP BY ALL
  HAVING count(cpu_usage) >= 30
)
SELECT
  message_id, server_id, timestamp, cpu_usage, baseline_mean,
  (cpu_usage - baseline_mean) / greatest(deviation, 1) AS z_score
FROM accepted_messages JOIN baselines USING (server_id)
WHERE round(abs(z_score), 6) > 3 AND timestamp IS NOT NULL
  AND least(cpu_usage, memory_usage, disk_io, network_in, network_out) >= 0
  AND greatest(cpu_usage, memory_usage) <= 100
  AND NOT isnan(greatest(disk_io, network_in, network_out, 0))
