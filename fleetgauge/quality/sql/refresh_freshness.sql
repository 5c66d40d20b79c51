-- Per ingest hour, how long readings waited until a refresh published them.
-- Uses: valid_readings
WITH runs AS (
  SELECT
    epoch_us(min(started_at) FILTER (task_name = 'silver')) AS read_at,
    epoch_us(min(ended_at) FILTER (task_name = 'gold_health')) AS published_at
  FROM refresh_attempts
  WHERE run_state = 'success'
  GROUP BY scheduled_at
),
waits AS (
  SELECT ingest_timestamp, ((SELECT min(published_at) FROM runs WHERE read_at >= arrived) - arrived) / 1e6 AS wait
  FROM (SELECT *, epoch_us(ingest_timestamp) AS arrived FROM valid_readings WHERE ingest_timestamp IS NOT NULL)
)
SELECT
  date_trunc('hour', ingest_timestamp) AS ingest_hour, count(*) AS readings,
  count(*) - count(wait) AS pending_readings, avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
