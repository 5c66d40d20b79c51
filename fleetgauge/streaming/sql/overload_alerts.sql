-- The runs of at least three high instants. The instant that ends a run is grouped with it.
-- Uses: utilization_instants
SELECT
  server_id,
  (list(timestamp ORDER BY timestamp))[3] AS opened_at,
  min(timestamp) AS high_since,
  max(timestamp) FILTER (NOT is_high) AS cleared_at,
  count(*) FILTER (is_high) AS high_instants
FROM (
  SELECT *, count(*) FILTER (NOT is_high) OVER (PARTITION BY server_id ORDER BY timestamp DESC) AS run
  FROM utilization_instants
)
GROUP BY server_id, run
HAVING high_instants >= 3
