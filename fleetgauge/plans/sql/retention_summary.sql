-- Per date, the rows that stay in bronze, those that move to the archive, and the readings in gold.
-- Uses: bronze_rows, valid_readings
SELECT
  metric_date, count(*) FILTER (stays) AS bronze_rows, count(*) FILTER (stays IS NOT TRUE) AS archived_rows,
  count(*) FILTER (failed_columns = '') AS gold_readings
FROM (
  SELECT *, cutoff IS NULL OR metric_date >= cutoff AS stays
  FROM (
    SELECT *, timestamp::DATE AS metric_date, (SELECT max(metric_date) - 9 FROM valid_readings) AS cutoff
    FROM bronze_rows
  )
)
GROUP BY ALL
