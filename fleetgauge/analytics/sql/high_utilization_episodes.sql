-- The unbroken runs of a server's high instants.
-- Uses: utilization_instants
WITH marked AS (
  SELECT
    *, (lag(is_high) OVER series AND timestamp <= lag(timestamp) OVER series + INTERVAL 1 HOUR) IS NOT TRUE AS is_new
  FROM utilization_instants
  WINDOW series AS (PARTITION BY server_id ORDER BY timestamp)
)
SELECT
  server_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS instants,
  max(peak_cpu) AS peak_cpu, max(peak_memory) AS peak_memory
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY server_id ORDER BY timestamp) AS episode FROM marked)
WHERE is_high
GROUP BY server_id, episode
