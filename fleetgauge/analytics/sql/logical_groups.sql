-- Every server id with the group of ids that shared names and locations connect it to.
-- Uses: valid_readings
WITH RECURSIVE aliases AS (
  SELECT DISTINCT server_id, server_name, location FROM valid_readings WHERE server_name != '' AND location != ''
),
reached AS (
  SELECT DISTINCT server_id, server_id AS other_id FROM valid_readings
  UNION
  SELECT reached.server_id, there.server_id
  FROM reached
  JOIN aliases AS here ON here.server_id = reached.other_id
  JOIN aliases AS there USING (server_name, location)
),
servers AS (
  SELECT server_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM valid_readings GROUP BY ALL
)
SELECT
  server_id, group_id, count(*) OVER machine AS group_size,
  min(first_seen) OVER machine AS group_first_seen, max(last_seen) OVER machine AS group_last_seen
FROM servers JOIN (SELECT server_id, min(other_id) AS group_id FROM reached GROUP BY ALL) USING (server_id)
WINDOW machine AS (PARTITION BY group_id)
