-- Exact CPU and memory percentiles per server, and the size they call for.
-- Uses: valid_readings
SELECT
  server_id, readings,
  cpu[(50 * len(cpu) + 99) // 100] AS cpu_p50,
  cpu[(95 * len(cpu) + 99) // 100] AS cpu_p95,
  cpu[(99 * len(cpu) + 99) // 100] AS cpu_p99,
  memory[(50 * len(memory) + 99) // 100] AS memory_p50,
  memory[(95 * len(memory) + 99) // 100] AS memory_p95,
  memory[(99 * len(memory) + 99) // 100] AS memory_p99,
  CASE
    WHEN cpu_p95 >= 80 OR memory_p95 >= 80 THEN 'undersized'
    WHEN cpu_p95 IS NULL OR memory_p95 IS NULL THEN 'unknown'
    WHEN cpu_p95 < 50 AND memory_p95 < 50 THEN 'oversized'
    ELSE 'fitting'
  END AS sizing
FROM (
  SELECT
    server_id, count(*) AS readings,
    list_sort(list(cpu_usage) FILTER (cpu_usage IS NOT NULL)) AS cpu,
    list_sort(list(memory_usage) FILTER (memory_usage IS NOT NULL)) AS memory
  FROM valid_readings
  GROUP BY ALL
)
