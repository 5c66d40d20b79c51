-- The instants whose CPU is unusual against the same server's 24 hours before.
-- Uses: valid_readings
SELECT
  *, count(*) OVER baseline AS baseline_points, avg(cpu_usage) OVER baseline AS baseline_mean,
  (cpu_usage - baseline_mean) / greatest(stddev_samp(cpu_usage) OVER baseline, 1) AS z_score
FROM (SELECT server_id, timestamp, max(cpu_usage) AS cpu_usage FROM valid_readings GROUP BY ALL)
WHERE cpu_usage IS NOT NULL
WINDOW baseline AS (
  PARTITION BY server_id ORDER BY timestamp RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW
)
QUALIFY baseline_points >= 10 AND round(abs(z_score), 6) > 3
