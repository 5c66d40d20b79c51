-- The periods in which a server was never silent for more than an hour.
-- Uses: valid_readings
WITH marked AS (
  SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY server_id ORDER BY timestamp) + INTERVAL 1 HOUR AS is_new
  FROM valid_readings
)
SELECT
  server_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS readings,
  max(timestamp) + INTERVAL 1 HOUR >= (SELECT max(timestamp) FROM valid_readings) AS is_live
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY server_id ORDER BY timestamp) AS session FROM marked)
GROUP BY server_id, session
