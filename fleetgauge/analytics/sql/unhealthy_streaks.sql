-- The runs of at least two red days.
-- Uses: daily_scores
SELECT
  server_id, min(metric_date) AS first_date, max(metric_date) AS last_date, count(*) AS red_days,
  min(health_score) AS lowest_score, max(metric_date) = (SELECT max(metric_date) FROM daily_scores) AS is_ongoing
FROM (
  SELECT *, metric_date - (row_number() OVER (PARTITION BY server_id ORDER BY metric_date))::INT AS streak
  FROM daily_scores
  WHERE round(health_score, 9) < 50
)
GROUP BY server_id, streak
HAVING count(*) >= 2
