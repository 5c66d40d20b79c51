-- The outcome of every run of the refresh, and the quarter hours without a run before it.
WITH tries AS (
  SELECT
    *, epoch_us(scheduled_at) AS due,
    1 = row_number() OVER (PARTITION BY scheduled_at, task_name ORDER BY try_number DESC, attempt_id DESC) AS is_last
  FROM refresh_attempts
  WHERE task_name IN ('silver', 'gold_hourly', 'gold_health', 'gold_location')
),
runs AS (
  SELECT
    due, min(epoch_us(started_at)) AS began, max(epoch_us(ended_at)) AS ended,
    string_agg(task_name, ',' ORDER BY task_name)
      FILTER (is_last AND run_state = 'failed' AND try_number >= 2) AS failed,
    count(*) FILTER (is_last AND run_state = 'success') AS succeeded, count(*) FILTER (try_number > 1) AS retries
  FROM tries
  GROUP BY due
)
SELECT
  make_timestamp(due) AS scheduled_at,
  CASE WHEN failed IS NOT NULL THEN 'failed' WHEN succeeded = 4 THEN 'success' ELSE 'unfinished' END AS run_outcome,
  failed AS failed_tasks, retries, (ended - began) / 1e6 AS duration_seconds,
  coalesce(ended - due > 9e8, false) AS overran,
  coalesce(ceil(due / 9e8) - floor(lag(due) OVER (ORDER BY due) / 9e8) - 1, 0)::BIGINT AS missed_before
FROM runs
