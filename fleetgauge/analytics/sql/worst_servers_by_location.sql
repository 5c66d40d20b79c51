-- Each location's three least healthy servers per day.
-- Uses: server_health
SELECT
  location, metric_date,
  row_number() OVER (
    site ORDER BY round(server_health_score, 9), server_name NULLS FIRST, server_id, server_type NULLS FIRST
  ) AS position,
  server_id, server_name, server_type, server_health_score,
  count(*) OVER site AS scored_servers, avg(server_health_score) OVER site AS location_avg_score
FROM server_health
WHERE server_health_score IS NOT NULL
WINDOW site AS (PARTITION BY location, metric_date)
QUALIFY position <= 3
