-- The server types and locations that differ from a more common one only in case or white space.
-- Uses: valid_readings
SELECT
  label, spelling,
  first(spelling) OVER (
    PARTITION BY label, lower(regexp_replace(spelling, '[\s\v\pZ]', '', 'g'))
    ORDER BY count(DISTINCT server_id) DESC, count(*) DESC, spelling
  ) AS usual_spelling,
  count(DISTINCT server_id) AS servers, count(*) AS readings
FROM valid_readings
UNPIVOT (spelling FOR label IN (server_type, location))
GROUP BY label, spelling
QUALIFY spelling != usual_spelling
