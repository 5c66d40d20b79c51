-- The Kolmogorov-Smirnov distance between each day's values and those of the seven days before.
-- Uses: valid_readings
WITH counted AS (
  SELECT
    server_type, metric_name, metric_date + age::INT AS compared_date, x,
    count(*) FILTER (age = 0) AS own, count(*) FILTER (age > 0) AS earlier
  FROM valid_readings UNPIVOT (x FOR metric_name IN (cpu_usage, memory_usage, disk_io, network_in, network_out)),
    range(8) AS ages(age)
  WHERE isfinite(x)
  GROUP BY ALL
),
gaps AS (
  SELECT
    *, sum(own) OVER whole AS day_values, sum(earlier) OVER whole AS baseline_values,
    abs(sum(own) OVER (whole ORDER BY x) * baseline_values - sum(earlier) OVER (whole ORDER BY x) * day_values) AS gap
  FROM counted
  WINDOW whole AS (PARTITION BY server_type, metric_name, compared_date)
)
SELECT
  server_type, metric_name, compared_date AS metric_date,
  day_values::BIGINT AS day_values, baseline_values::BIGINT AS baseline_values,
  gap / (day_values * baseline_values) AS drift, x AS at_value
FROM gaps
WHERE day_values > 0 AND baseline_values > 0
QUALIFY 1 = row_number() OVER (PARTITION BY server_type, metric_name, compared_date ORDER BY gap DESC, x)
