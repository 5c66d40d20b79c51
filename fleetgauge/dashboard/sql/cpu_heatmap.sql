-- Mean CPU as a grid of locations by server types.
-- Uses: location_summary
PIVOT (FROM location_summary WHERE server_type IN ('application', 'cache', 'database', 'file', 'web'))
ON server_type IN ('application', 'cache', 'database', 'file', 'web')
USING max(avg_cpu)
GROUP BY location
