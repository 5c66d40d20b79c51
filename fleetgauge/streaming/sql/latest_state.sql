-- Every server's newest reading.
-- Uses: valid_readings
SELECT DISTINCT ON (server_id)
  * EXCLUDE (processing_delay_ms, is_high_utilization, metric_date, hour_of_day), is_high_utilization
FROM valid_readings
ORDER BY
  timestamp DESC, ingest_timestamp DESC, server_name DESC, server_type DESC, location DESC,
  cpu_usage DESC, memory_usage DESC, disk_io DESC, network_in DESC, network_out DESC
