-- Each daily score beside yesterday's and the trailing week's.
-- Uses: daily_scores
SELECT
  today.*, yesterday.health_score AS previous_score, today.health_score - previous_score AS score_change,
  avg(today.health_score) OVER week AS week_score, count(today.health_score) OVER week AS week_days
FROM daily_scores AS today
LEFT JOIN daily_scores AS yesterday
  ON yesterday.server_id = today.server_id AND yesterday.metric_date = today.metric_date - 1
WINDOW week AS (PARTITION BY today.server_id ORDER BY today.metric_date RANGE INTERVAL 6 DAY PRECEDING)
