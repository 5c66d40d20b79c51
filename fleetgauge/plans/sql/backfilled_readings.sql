-- The distinct accepted readings that bronze lacks.
-- Uses: accepted_messages, bronze_rows
SELECT min(message_id) AS first_message_id, sent.* EXCLUDE (message_id, publish_time)
FROM accepted_messages AS sent
ANTI JOIN bronze_rows AS held ON
  (sent.server_id, sent.server_name, sent.server_type, sent.location, sent.timestamp,
   sent.cpu_usage, sent.memory_usage, sent.disk_io, sent.network_in, sent.network_out)
  IS NOT DISTINCT FROM
  (held.server_id, held.server_name, held.server_type, held.location, held.timestamp,
   held.cpu_usage, held.memory_usage, held.disk_io, held.network_in, held.network_out)
GROUP BY ALL
