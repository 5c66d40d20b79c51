-- The server-hours of the newest date that get a risk, and whether the next hour was overloaded.
-- Uses: valid_readings
WITH hours AS (
  SELECT server_id, date_trunc('hour', timestamp) AS hour_start, avg(is_high_utilization::INT) AS high_share
  FROM valid_readings
  WHERE metric_date = (SELECT max(metric_date) FROM valid_readings)
  GROUP BY ALL
)
SELECT this.*, later.high_share >= 0.5 AS next_overloaded
FROM hours AS this
JOIN hours AS later ON later.server_id = this.server_id AND later.hour_start = this.hour_start + INTERVAL 1 HOUR
