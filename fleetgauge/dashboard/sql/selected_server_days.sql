-- Every dashboard request with each server-day that it matches.
-- Uses: dated_selections, server_health
SELECT selection_id, server_health.*
FROM dated_selections JOIN server_health ON selected_date = metric_date
WHERE if(server_types IS NULL, server_type IS NOT NULL, server_types = [] OR list_contains(server_types, server_type))
  AND if(locations IS NULL, location IS NOT NULL, locations = [] OR list_contains(locations, location))
