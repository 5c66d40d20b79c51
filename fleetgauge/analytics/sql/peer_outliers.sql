-- The servers whose daily CPU is far from the median of their type.
-- Uses: valid_readings
WITH servers AS (
  SELECT server_id, server_type, metric_date, avg(cpu_usage) AS avg_cpu
  FROM valid_readings
  WHERE cpu_usage IS NOT NULL AND server_type IS NOT NULL
  GROUP BY ALL
),
centred AS (
  SELECT *, count(*) OVER peers AS peer_count, median(avg_cpu) OVER peers AS peer_median
  FROM servers
  WINDOW peers AS (PARTITION BY server_type, metric_date)
)
SELECT
  *, median(abs(avg_cpu - peer_median)) OVER (PARTITION BY server_type, metric_date) AS peer_mad,
  (avg_cpu - peer_median) / (1.4826 * peer_mad) AS robust_z
FROM centred
QUALIFY peer_count >= 5 AND peer_mad > 1e-6 AND abs(robust_z) > 3
