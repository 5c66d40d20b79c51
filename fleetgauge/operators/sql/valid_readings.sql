-- The silver rows.
-- Uses: bronze_rows
SELECT
  * EXCLUDE (ingest_timestamp, failed_columns),
  date_sub('millisecond', timestamp, ingest_timestamp) AS processing_delay_ms,
  coalesce(greatest(cpu_usage, memory_usage) > 90, false) AS is_high_utilization,
  timestamp::DATE AS metric_date,
  hour(timestamp) AS hour_of_day,
  ingest_timestamp
FROM bronze_rows
WHERE failed_columns = ''
