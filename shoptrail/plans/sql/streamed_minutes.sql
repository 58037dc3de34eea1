-- Revenue per minute of the topic's purchases.
-- uses: message_events
SELECT date_trunc('minute', event_time) AS minute_start, sum(price) AS total_sales
FROM message_events
WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY minute_start
