-- One reading per accepted delivery.
-- Uses: decoded_messages
SELECT decoded_messages.* EXCLUDE (message_id, publish_time, deliveries, payload_bytes, reason)
FROM decoded_messages JOIN metric_messages USING (message_id)
WHERE reason IS NULL
