-- The fields and value types that senders publish.
-- Uses: payload_fields
SELECT
  field_name, json_type, count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
  (json_type = 'string' AND field_name IN ('timestamp', 'server_id', 'server_name', 'server_type', 'location'))
    OR (json_type = 'number' AND field_name IN ('cpu_usage', 'memory_usage', 'disk_io', 'network_in', 'network_out'))
    AS is_expected
FROM payload_fields
GROUP BY field_name, json_type
