-- Each layer's rows per date with and without the servers that the fleet's configuration lacks.
-- Uses: bronze_rows, valid_readings, hourly_metrics, server_health
WITH per_server(table_name, metric_date, server_id, high) AS (
  SELECT 'bronze', timestamp::DATE, server_id, (failed_columns = '' AND greatest(cpu_usage, memory_usage) > 90)::INT
  FROM bronze_rows
  UNION ALL SELECT 'silver', metric_date, server_id, is_high_utilization::INT FROM valid_readings
  UNION ALL SELECT 'gold_hourly', metric_date, server_id, high_utilization_count FROM hourly_metrics
  UNION ALL SELECT 'gold_health', metric_date, server_id, high_utilization_minutes FROM server_health
),
stored(table_name, metric_date, stays, high) AS (
  SELECT table_name, metric_date, server_id IS NULL OR producer_id IS NOT NULL, high
  FROM per_server LEFT JOIN fleet_servers USING (server_id)
  UNION ALL
  SELECT 'gold_location', metric_date, count(producer_id) > 0, count(producer_id) FILTER (is_high_utilization)
  FROM valid_readings LEFT JOIN (SELECT server_id, producer_id FROM fleet_servers) USING (server_id)
  GROUP BY location, server_type, metric_date
)
SELECT
  table_name, metric_date, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
  coalesce(sum(high) FILTER (stays), 0)::BIGINT AS high_readings
FROM stored
GROUP BY ALL
