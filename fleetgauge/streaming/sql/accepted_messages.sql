-- One reading per accepted message.
-- Uses: decoded_messages
SELECT * EXCLUDE (deliveries, payload_bytes, reason) FROM decoded_messages WHERE reason IS NULL
