-- Each server's CPU values, clipped at three deviations until a pass discards nothing.
-- Uses: valid_readings
WITH RECURSIVE passes AS (
  SELECT server_id, count(*) AS total_values, 0::BIGINT AS rounds, list(cpu_usage) AS kept
  FROM valid_readings
  WHERE cpu_usage IS NOT NULL
  GROUP BY server_id
  HAVING count(*) >= 10
  UNION ALL
  SELECT server_id, total_values, rounds + 1, [cpu FOR cpu IN kept IF abs(cpu - mean) <= reach] AS clipped
  FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) + 1e-6 AS reach FROM passes)
  WHERE len(clipped) < len(kept)
)
SELECT
  server_id, total_values, len(kept) AS kept_values, rounds, list_avg(kept) AS baseline_cpu,
  baseline_cpu + 3 * list_stddev_samp(kept) AS alert_limit
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY server_id)
