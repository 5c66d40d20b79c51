-- The covered and the highly utilized minutes per server and day.
-- Uses: utilization_instants
WITH spans AS (
  SELECT
    server_id, is_high, timestamp AS since,
    least(lead(timestamp, 1, timestamp) OVER series, since + INTERVAL 1 HOUR) AS until
  FROM utilization_instants
  WINDOW series AS (PARTITION BY server_id ORDER BY timestamp)
),
pieces AS (
  SELECT *, epoch_us(least(until, metric_date + INTERVAL 1 DAY)) - epoch_us(greatest(since, metric_date)) AS micros
  FROM (SELECT *, since::DATE + unnest([0, 1]) AS metric_date FROM spans)
)
SELECT
  server_id, metric_date, sum(micros) / 6e7 AS covered_minutes, sum(micros * is_high::INT) / 6e7 AS high_minutes,
  100 * high_minutes / covered_minutes AS high_time_percentage
FROM pieces
WHERE micros > 0
GROUP BY server_id, metric_date
