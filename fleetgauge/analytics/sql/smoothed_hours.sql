-- The hourly CPU series, smoothed step by step with a half-life of six hours.
-- Uses: hourly_cpu_means
WITH RECURSIVE series AS (
  SELECT
    *, row_number() OVER in_order AS step,
    pow(0.5, date_diff('hour', lag(hour_start) OVER in_order, hour_start) / 6) AS kept
  FROM hourly_cpu_means
  WINDOW in_order AS (PARTITION BY server_id ORDER BY hour_start)
),
smoothed AS (
  SELECT *, hourly_cpu AS smoothed_cpu FROM series WHERE step = 1
  UNION ALL
  SELECT series.*, series.kept * smoothed_cpu + (1 - series.kept) * series.hourly_cpu
  FROM smoothed JOIN series ON series.server_id = smoothed.server_id AND series.step = smoothed.step + 1
)
SELECT server_id, hour_start, hourly_cpu, smoothed_cpu FROM smoothed
