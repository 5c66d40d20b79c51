-- Exact delay percentiles per location and ingest date.
-- Uses: valid_readings
SELECT
  location, ingest_date, len(delays) AS readings, delays[1] AS min_ms,
  delays[(50 * readings + 99) // 100] AS p50_ms,
  delays[(95 * readings + 99) // 100] AS p95_ms,
  delays[(99 * readings + 99) // 100] AS p99_ms,
  delays[readings] AS max_ms, negative_delays, late_readings
FROM (
  SELECT
    location, ingest_timestamp::DATE AS ingest_date, list_sort(list(processing_delay_ms)) AS delays,
    count(*) FILTER (processing_delay_ms < 0) AS negative_delays,
    count(*) FILTER (processing_delay_ms > 900000) AS late_readings
  FROM valid_readings
  WHERE ingest_timestamp IS NOT NULL
  GROUP BY ALL
)
