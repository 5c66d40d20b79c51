-- The hourly traffic with one row per direction.
-- Uses: hourly_load
SELECT
  server_type, hour_of_day,
  unnest(['total_net_in', 'total_net_out']) AS traffic_type, unnest([total_net_in, total_net_out]) AS traffic_volume
FROM hourly_load
