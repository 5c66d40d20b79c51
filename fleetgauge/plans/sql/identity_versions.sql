-- Each server's successive combinations of name, type and location.
-- Uses: valid_readings
WITH instants AS (
  SELECT server_id, timestamp, max([server_name, server_type, location]) AS labels
  FROM valid_readings
  WHERE server_name IS NOT NULL AND server_type IS NOT NULL AND location IS NOT NULL
  GROUP BY ALL
),
changes AS (
  FROM instants QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY server_id ORDER BY timestamp)
)
SELECT
  server_id, row_number() OVER history AS version_number,
  labels[1] AS server_name, labels[2] AS server_type, labels[3] AS location,
  timestamp AS valid_from, lead(timestamp) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY server_id ORDER BY timestamp)
