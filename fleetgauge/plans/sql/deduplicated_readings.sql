-- Every distinct valid reading once.
-- Uses: valid_readings
SELECT
  * EXCLUDE (processing_delay_ms, is_high_utilization, metric_date, hour_of_day, ingest_timestamp),
  min(ingest_timestamp) AS ingest_timestamp, max(ingest_timestamp) AS last_ingest_timestamp, count(*) AS copies
FROM valid_readings
GROUP BY ALL
