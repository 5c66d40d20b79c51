-- Rows, high readings and inbound traffic of silver and the gold tables, per date.
-- Uses: valid_readings, hourly_metrics, server_health, location_performance
SELECT
  table_name, metric_date, count(*) AS table_rows, sum(high)::BIGINT AS high_readings, sum(inbound) AS total_network_in
FROM (
  SELECT 'silver', metric_date, is_high_utilization::BIGINT, network_in FROM valid_readings
  UNION ALL SELECT 'gold_hourly', metric_date, high_utilization_count, total_network_in FROM hourly_metrics
  UNION ALL SELECT 'gold_health', metric_date, high_utilization_minutes, daily_network_in FROM server_health
  UNION ALL SELECT 'gold_location', metric_date, high_utilization_count, total_network_in FROM location_performance
) AS stored(table_name, metric_date, high, inbound)
GROUP BY ALL
