-- The stored readings with their times in UTC, and the columns that fail validation.
SELECT
  server_id, server_name, server_type, location,
  make_timestamp(epoch_us(timestamp)) AS timestamp,
  cpu_usage, memory_usage, disk_io, network_in, network_out,
  make_timestamp(epoch_us(ingest_timestamp)) AS ingest_timestamp,
  concat_ws(',',
    CASE WHEN timestamp IS NULL THEN 'timestamp' END,
    CASE WHEN server_id IS NULL THEN 'server_id' END,
    CASE WHEN isnan(cpu_usage) OR cpu_usage NOT BETWEEN 0 AND 100 THEN 'cpu_usage' END,
    CASE WHEN isnan(memory_usage) OR memory_usage NOT BETWEEN 0 AND 100 THEN 'memory_usage' END,
    CASE WHEN isnan(disk_io) OR disk_io < 0 THEN 'disk_io' END,
    CASE WHEN isnan(network_in) OR network_in < 0 THEN 'network_in' END,
    CASE WHEN isnan(network_out) OR network_out < 0 THEN 'network_out' END
  ) AS failed_columns
FROM raw_readings
