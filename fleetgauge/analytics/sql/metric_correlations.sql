-- Pearson's coefficient per server type and pair of metrics.
-- Uses: valid_readings
WITH pairs AS (
  SELECT
    server_type,
    ['cpu_usage', 'memory_usage', 'disk_io', 'network_in', 'network_out'] AS names,
    [cpu_usage, memory_usage, disk_io, network_in, network_out] AS metrics,
    unnest([1, 1, 1, 1, 2, 2, 2, 3, 3, 4]) AS a, unnest([2, 3, 4, 5, 3, 4, 5, 4, 5, 5]) AS b
  FROM valid_readings
),
usable AS (
  SELECT
    server_type, names[a] AS metric_a, names[b] AS metric_b, isfinite(metrics[a]) AND isfinite(metrics[b]) AS has_both,
    if(has_both, metrics[a], NULL) AS x, if(has_both, metrics[b], NULL) AS y
  FROM pairs
)
SELECT
  server_type, metric_a, metric_b, count(x) AS pair_count,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM usable
GROUP BY ALL
