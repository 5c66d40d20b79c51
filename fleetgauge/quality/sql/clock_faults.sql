-- The servers whose clock is unset, runs ahead or ticks in whole seconds.
-- Uses: valid_readings
SELECT
  server_id, count(*) AS readings,
  count(*) FILTER (year(timestamp) < 2000) AS unset_readings,
  count(*) FILTER (processing_delay_ms <= -1000) AS early_readings,
  coalesce(max(-processing_delay_ms) FILTER (processing_delay_ms < 0), 0) AS ahead_by_ms,
  count(*) >= 10 AND bool_and(timestamp = date_trunc('second', timestamp)) AS ticks_in_seconds,
  early_readings * 20 >= readings AS runs_ahead
FROM valid_readings
GROUP BY server_id
HAVING unset_readings > 0 OR runs_ahead OR ticks_in_seconds
