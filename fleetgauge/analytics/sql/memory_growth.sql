-- The servers whose hourly memory rose by half a point a day over their last week.
-- Uses: valid_readings
WITH points AS (
  SELECT *, date_diff('hour', max(hour_start) OVER (PARTITION BY server_id), hour_start) / 24 AS days
  FROM (
    SELECT server_id, date_trunc('hour', timestamp) AS hour_start, avg(memory_usage) AS memory
    FROM valid_readings
    WHERE memory_usage IS NOT NULL
    GROUP BY ALL
  )
)
SELECT
  server_id, max(hour_start) AS last_hour, count(*) AS hours_used,
  regr_slope(memory, days) AS growth_per_day, regr_intercept(memory, days) AS fitted_memory,
  greatest((100 - fitted_memory) / growth_per_day, 0) AS days_to_full
FROM points
WHERE days > -7
GROUP BY server_id
HAVING hours_used >= 48 AND growth_per_day >= 0.5
