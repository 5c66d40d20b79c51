-- The best split of a server's hourly CPU into two levels, where these differ by ten points.
-- Uses: hourly_cpu_means
WITH splits AS (
  SELECT
    server_id, hour_start AS shift_hour,
    count(*) OVER earlier AS hours_before, count(*) OVER later AS hours_after,
    avg(hourly_cpu) OVER earlier AS mean_before, avg(hourly_cpu) OVER later AS mean_after,
    hours_before * var_pop(hourly_cpu) OVER earlier + hours_after * var_pop(hourly_cpu) OVER later AS error
  FROM hourly_cpu_means
  WINDOW
    earlier AS (PARTITION BY server_id ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    later AS (PARTITION BY server_id ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (error)
FROM splits
WHERE hours_before >= 24 AND hours_after >= 24
QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY round(error, 6), shift_hour) = 1
  AND round(abs(mean_after - mean_before), 9) >= 10
