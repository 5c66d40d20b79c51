-- Every server with its type, if it reports exactly one of the configured ones.
-- Uses: valid_readings
SELECT server_id, CASE WHEN count(DISTINCT configured) = 1 THEN max(configured) END AS known_type
FROM (
  SELECT *, if(server_type IN ('application', 'cache', 'database', 'file', 'web'), server_type, NULL) AS configured
  FROM valid_readings
)
GROUP BY server_id
