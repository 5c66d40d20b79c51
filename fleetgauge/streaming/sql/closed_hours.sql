-- The server-hours whose grace period is over, from the readings that arrived within it.
-- Uses: valid_readings
SELECT
  server_id, hour_start, count(*) AS num_metrics,
  count(*) FILTER (is_high_utilization) AS high_utilization_count,
  avg(cpu_usage) AS avg_cpu_usage, avg(memory_usage) AS avg_memory_usage
FROM (
  SELECT *, date_trunc('hour', timestamp) AS hour_start, hour_start + INTERVAL 3 HOUR AS closes_at
  FROM valid_readings
)
WHERE ingest_timestamp < closes_at AND closes_at <= (SELECT max(ingest_timestamp) FROM valid_readings)
GROUP BY ALL
