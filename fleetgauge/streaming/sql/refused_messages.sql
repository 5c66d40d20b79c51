-- The messages that cannot become bronze rows.
-- Uses: decoded_messages
SELECT message_id, publish_time, reason, payload_bytes, deliveries FROM decoded_messages WHERE reason IS NOT NULL
