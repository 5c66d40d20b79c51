-- The server-hours of the newest date that get a forecast, with their value and the mean of the history.
-- Uses: valid_readings, hourly_cpu_means
SELECT server_id, hour_start, hourly_cpu AS actual_cpu, avg(hourly_cpu) FILTER (is_past) OVER server AS naive_cpu
FROM (SELECT *, hour_start < (SELECT max(metric_date) FROM valid_readings) AS is_past FROM hourly_cpu_means)
WINDOW server AS (PARTITION BY server_id)
QUALIFY NOT is_past AND count(*) FILTER (is_past) OVER server >= 72
