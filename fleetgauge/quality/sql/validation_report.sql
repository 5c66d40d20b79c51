-- Per ingest date and location, the rows that break each rule.
-- Uses: bronze_rows
SELECT
  ingest_timestamp::DATE AS ingest_date, location, count(*) AS total_rows,
  count(*) FILTER (contains(failed_columns, 'timestamp')) AS null_timestamp,
  count(*) FILTER (contains(failed_columns, 'server_id')) AS null_server_id,
  count(*) FILTER (contains(failed_columns, 'cpu_usage')) AS bad_cpu,
  count(*) FILTER (contains(failed_columns, 'memory_usage')) AS bad_memory,
  count(*) FILTER (contains(failed_columns, 'disk_io')) AS bad_disk_io,
  count(*) FILTER (contains(failed_columns, 'network_in')) AS bad_network_in,
  count(*) FILTER (contains(failed_columns, 'network_out')) AS bad_network_out,
  count(*) FILTER (failed_columns != '') AS rejected_rows,
  100 * avg((failed_columns != '')::INT) AS rejected_percentage
FROM bronze_rows
GROUP BY ALL
