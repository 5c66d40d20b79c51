-- The pauses between a server's neighbouring timestamps that exceed its limit.
-- Uses: valid_readings
SELECT
  server_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
  if(frequency_ms IS NULL, 3600000, greatest(5 * frequency_ms, 900000)) AS limit_ms
FROM (
  SELECT server_id, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY server_id ORDER BY timestamp) AS gap_end
  FROM valid_readings
)
LEFT JOIN fleet_servers USING (server_id)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1000 * limit_ms
