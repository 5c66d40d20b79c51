-- Per publishing hour, the messages that were redelivered, republished or misattributed.
-- Uses: distinct_messages, payload_fields
SELECT
  date_trunc('hour', publish_time) AS publish_hour, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
  count(*) FILTER (deliveries > 1) AS redelivered_messages,
  count(*) FILTER (message_id > original_id) AS republished_messages,
  count(*) FILTER (attr_server_id IS NULL) AS missing_attribute,
  count(*) FILTER (attr_server_id != content) AS mismatched_attribute,
  sum(octet_length(payload))::BIGINT AS payload_bytes
FROM (SELECT *, min(message_id) OVER (PARTITION BY payload) AS original_id FROM distinct_messages)
LEFT JOIN (
  SELECT message_id, content FROM payload_fields WHERE field_name = 'server_id' AND json_type = 'string'
) USING (message_id)
GROUP BY ALL
