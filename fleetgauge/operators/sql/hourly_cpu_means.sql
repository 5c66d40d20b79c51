-- Each server's mean CPU per clock hour.
-- Uses: valid_readings
SELECT server_id, date_trunc('hour', timestamp) AS hour_start, avg(cpu_usage) AS hourly_cpu
FROM valid_readings
WHERE cpu_usage IS NOT NULL
GROUP BY ALL
