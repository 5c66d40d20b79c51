-- The choices of the three filters.
-- Uses: valid_readings
SELECT
  'server_type' AS filter_name, row_number() OVER (ORDER BY server_type NULLS FIRST) AS position,
  server_type AS option_value, true AS is_default
FROM (SELECT DISTINCT server_type FROM valid_readings)
UNION ALL
SELECT 'location', row_number() OVER (ORDER BY location NULLS FIRST), location, true
FROM (SELECT DISTINCT location FROM valid_readings)
UNION ALL
SELECT 'metric_date', row_number() OVER (ORDER BY metric_date DESC) AS position, metric_date::VARCHAR, position = 1
FROM (SELECT DISTINCT metric_date FROM valid_readings)
QUALIFY position <= 10
