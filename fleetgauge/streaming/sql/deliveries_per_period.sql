-- The deliveries of every six hours of publish time by their outcome, and the accepted ones so far.
-- Uses: decoded_messages
SELECT
  time_bucket(INTERVAL 6 HOUR, decoded_messages.publish_time) AS period_start,
  count(*) AS deliveries, count(*) - count(reason) AS stored_rows, count(reason) AS refused_deliveries,
  count(*) FILTER (reason = 'bad_encoding') AS bad_encoding, count(*) FILTER (reason = 'bad_json') AS bad_json,
  count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp, count(*) FILTER (reason = 'bad_metric') AS bad_metric,
  sum(stored_rows) OVER (ORDER BY period_start)::BIGINT AS bronze_rows
FROM decoded_messages JOIN metric_messages USING (message_id)
GROUP BY period_start
