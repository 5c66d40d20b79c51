-- A day's servers ranked by their finite network traffic.
-- Uses: valid_readings
SELECT
  *, row_number() OVER busiest_first AS position, traffic / sum(traffic) OVER day AS traffic_share,
  sum(traffic) OVER busiest_first / sum(traffic) OVER day AS cumulative_share
FROM (
  SELECT metric_date, server_id, round(sum(volume), 2) AS traffic
  FROM (SELECT *, unnest([network_in, network_out]) AS volume FROM valid_readings)
  WHERE isfinite(volume)
  GROUP BY ALL
)
WHERE traffic > 0
WINDOW day AS (PARTITION BY metric_date), busiest_first AS (PARTITION BY metric_date ORDER BY traffic DESC, server_id)
