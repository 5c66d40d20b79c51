-- The top-level fields of every message; of a repeated key, the last.
-- Uses: distinct_messages
SELECT
  message_id, publish_time, field.key AS field_name, field.value ->> '$' AS content,
  CASE field.type
    WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number'
    WHEN 'UBIGINT' THEN 'number' ELSE lower(field.type)
  END AS json_type
FROM distinct_messages, LATERAL json_each(CASE WHEN is_object THEN text END) AS field
QUALIFY field.id = max(field.id) OVER (PARTITION BY message_id, field.key)
