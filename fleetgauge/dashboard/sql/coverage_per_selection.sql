-- The date, servers and readings that every request covers.
-- Uses: dated_selections, selected_server_days
SELECT
  selection_id, selected_date, count(server_id) > 0 AS has_data, count(DISTINCT server_id) AS num_servers,
  coalesce(sum(total_metrics), 0)::BIGINT AS num_readings,
  coalesce(sum(high_utilization_minutes), 0)::BIGINT AS high_readings
FROM dated_selections LEFT JOIN selected_server_days USING (selection_id)
GROUP BY ALL
