-- The worst-servers panel of every request.
-- Uses: selected_server_days
SELECT
  selection_id,
  row_number() OVER (
    PARTITION BY selection_id
    ORDER BY round(server_health_score, 9) NULLS FIRST, server_name NULLS FIRST, server_id,
      server_type NULLS FIRST, location NULLS FIRST
  ) AS position,
  server_id, server_name, server_type, location, metric_date, server_health_score
FROM selected_server_days
QUALIFY position <= 20
