-- Every dashboard request with the date that it shows.
-- Uses: valid_readings
SELECT
  selection_id, server_types, locations,
  coalesce(metric_date, (SELECT max(metric_date) FROM valid_readings)) AS selected_date
FROM panel_selections
