-- The stretches of at least five instants with exactly the same CPU and memory.
-- Uses: valid_readings
WITH instants AS (
  SELECT server_id, timestamp, max([cpu_usage, memory_usage]) AS pair
  FROM valid_readings
  WHERE cpu_usage IS NOT NULL AND memory_usage IS NOT NULL
  GROUP BY ALL
),
numbered AS (
  SELECT
    *,
    row_number() OVER (PARTITION BY server_id ORDER BY timestamp)
      - row_number() OVER (PARTITION BY server_id, pair ORDER BY timestamp) AS stretch
  FROM instants
)
SELECT
  server_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS instants,
  pair[1] AS cpu_usage, pair[2] AS memory_usage
FROM numbered
GROUP BY server_id, pair, stretch
HAVING count(*) >= 5
