-- Every number of the gauges and the three main panels of the default selection.
-- Uses: valid_readings, worst_servers, gauges, hourly_load, location_summary
SELECT
  panel, position, server_type, location, hour_of_day, measure, measure_value,
  (SELECT max(metric_date) FROM valid_readings) AS metric_date
FROM (
  SELECT 'kpis' AS panel, kpi AS measure, kpi_value AS measure_value FROM gauges
  UNION ALL BY NAME
  SELECT 'worst_servers' AS panel, * FROM worst_servers UNPIVOT INCLUDE NULLS (
    measure_value FOR measure IN (server_health_score, avg_daily_cpu, avg_daily_memory, high_utilization_percentage))
  UNION ALL BY NAME
  SELECT 'hourly' AS panel, * FROM hourly_load UNPIVOT INCLUDE NULLS (
    measure_value FOR measure IN (avg_cpu, avg_memory, avg_disk_io, total_net_in, total_net_out))
  UNION ALL BY NAME
  SELECT 'location' AS panel, * FROM location_summary UNPIVOT INCLUDE NULLS (
    measure_value FOR measure IN (avg_cpu, avg_memory, high_util_count, high_util_pct))
)
