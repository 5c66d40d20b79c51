-- One row per message, with its payload as text and whether that is exactly one JSON object.
SELECT *, coalesce(try(json_type(text)) = 'OBJECT', false) AS is_object
FROM (
  SELECT
    message_id, make_timestamp(epoch_us(publish_time)) AS publish_time, attr_server_id, payload,
    try(decode(payload)) AS text, count(*) AS deliveries
  FROM metric_messages
  GROUP BY ALL
)
