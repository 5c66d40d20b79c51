-- Every message with its reading, or with the reason why it is refused.
-- Uses: distinct_messages, payload_fields
WITH typed AS (
  SELECT
    *,
    field_name IN ('cpu_usage', 'memory_usage', 'disk_io', 'network_in', 'network_out') AS is_metric,
    CASE WHEN json_type IN ('string', 'number') THEN try_cast(content AS DOUBLE) END AS number,
    CASE WHEN regexp_full_match(content, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?') THEN
      make_timestamp(epoch_us(try_cast(regexp_replace(content, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
    END AS instant
  FROM payload_fields
  WHERE json_type != 'null'
),
readings AS (
  SELECT
    message_id,
    max(content) FILTER (field_name = 'server_id') AS server_id,
    max(content) FILTER (field_name = 'server_name') AS server_name,
    max(content) FILTER (field_name = 'server_type') AS server_type,
    max(content) FILTER (field_name = 'location') AS location,
    max(instant) FILTER (field_name = 'timestamp') AS timestamp,
    max(number) FILTER (field_name = 'cpu_usage') AS cpu_usage,
    max(number) FILTER (field_name = 'memory_usage') AS memory_usage,
    max(number) FILTER (field_name = 'disk_io') AS disk_io,
    max(number) FILTER (field_name = 'network_in') AS network_in,
    max(number) FILTER (field_name = 'network_out') AS network_out,
    bool_or(field_name = 'timestamp' AND instant IS NULL) AS bad_timestamp,
    bool_or(is_metric AND number IS NULL) AS bad_metric
  FROM typed
  GROUP BY ALL
)
SELECT
  message_id, publish_time, deliveries, octet_length(payload) AS payload_bytes,
  CASE
    WHEN text IS NULL THEN 'bad_encoding' WHEN NOT is_object THEN 'bad_json'
    WHEN bad_timestamp THEN 'bad_timestamp' WHEN bad_metric THEN 'bad_metric'
  END AS reason,
  readings.* EXCLUDE (message_id, bad_timestamp, bad_metric)
FROM distinct_messages LEFT JOIN readings USING (message_id)
