-- Missing, distinct, non-finite and extreme values of every bronze column.
-- The extra row isn't counted; it keeps the columns of an empty table listed.
-- Uses: bronze_rows
WITH listed AS (SELECT *, true AS counted FROM bronze_rows UNION ALL BY NAME SELECT NULL AS counted)
SELECT
  column_name, count(counted) AS total_rows, total_rows - count(x) AS null_rows, count(DISTINCT x) AS distinct_values,
  count(*) FILTER (isnan(x)) AS nan_rows, count(*) FILTER (isinf(x)) AS infinite_rows,
  min(x) FILTER (isfinite(x)) AS min_number, max(x) FILTER (isfinite(x)) AS max_number
FROM listed
UNPIVOT INCLUDE NULLS (x FOR column_name IN (cpu_usage, memory_usage, disk_io, network_in, network_out))
GROUP BY column_name
UNION ALL BY NAME
SELECT
  column_name, count(counted) AS total_rows, total_rows - count(x) AS null_rows, count(DISTINCT x) AS distinct_values,
  min(x) AS min_time, max(x) AS max_time
FROM listed
UNPIVOT INCLUDE NULLS (x FOR column_name IN (timestamp, ingest_timestamp))
GROUP BY column_name
UNION ALL BY NAME
SELECT
  column_name, count(counted) AS total_rows, total_rows - count(x) AS null_rows, count(DISTINCT x) AS distinct_values,
  count(*) FILTER (x = '') AS empty_rows, max(length(x)) AS max_length
FROM listed
UNPIVOT INCLUDE NULLS (x FOR column_name IN (server_id, server_name, server_type, location))
GROUP BY column_name
