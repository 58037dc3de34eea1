SELECT date_trunc('minute', event_time) AS minute_start, sum(price) AS total_sales
FROM raw_events
WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY minute_start
