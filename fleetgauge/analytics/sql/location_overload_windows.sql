-- The runs of hours in which at least two, and at least half, of a location's servers had a high reading.
-- Uses: valid_readings
WITH troubled AS (
  SELECT
    location, date_trunc('hour', timestamp) AS hour_start,
    list(DISTINCT server_id) FILTER (is_high_utilization) AS overloaded
  FROM valid_readings
  WHERE location IS NOT NULL
  GROUP BY ALL
  HAVING len(overloaded) >= 2 AND 2 * len(overloaded) >= count(DISTINCT server_id)
)
SELECT
  location, min(hour_start) AS window_start, max(hour_start) + INTERVAL 1 HOUR AS window_end,
  max(len(overloaded)) AS peak_overloaded, list_unique(flatten(list(overloaded)))::BIGINT AS affected_servers
FROM (
  SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY location ORDER BY hour_start)) AS run FROM troubled
)
GROUP BY location, run
