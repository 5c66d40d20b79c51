-- Configured against reporting servers.
-- Uses: valid_readings
WITH seen AS (
  SELECT
    server_id, count(DISTINCT timestamp) AS seen_instants, min(timestamp) AS first_seen, max(timestamp) AS last_seen
  FROM valid_readings
  GROUP BY ALL
)
SELECT
  server_id, producer_id,
  CASE
    WHEN producer_id IS NULL THEN 'unregistered'
    WHEN last_seen IS NULL THEN 'never_reported'
    WHEN last_seen + INTERVAL 1 HOUR < max(last_seen) OVER () THEN 'silent'
    ELSE 'reporting'
  END AS coverage_status,
  coalesce(seen_instants, 0) AS instants, first_seen, last_seen,
  CASE WHEN frequency_ms > 0 AND last_seen IS NOT NULL THEN
    1 + greatest(epoch_us(last_seen) - epoch_us(started_at), 0) // 1000 // frequency_ms
  END AS expected_instants,
  instants / expected_instants AS completeness
FROM seen FULL JOIN fleet_servers USING (server_id)
