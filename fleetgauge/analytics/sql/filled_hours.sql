-- The hourly CPU series with outages of up to a day interpolated.
-- Uses: hourly_cpu_means
WITH neighbours AS (
  SELECT
    *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS distance, lead(hourly_cpu) OVER series AS next_cpu
  FROM hourly_cpu_means
  WINDOW series AS (PARTITION BY server_id ORDER BY hour_start)
)
SELECT *, false AS is_filled FROM hourly_cpu_means
UNION ALL
SELECT server_id, hour_start + to_hours(step), (hourly_cpu * (distance - step) + next_cpu * step) / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance <= 24)
