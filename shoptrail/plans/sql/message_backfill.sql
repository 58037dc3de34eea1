-- uses: all_events
SELECT event_time::DATE AS event_date,
    count(*) - count(message_id) AS rows_before,
    count(message_id) AS rows_added,
    count(*) AS rows_after,
    sum(price) FILTER (event_type = 'purchase') AS revenue_after
FROM all_events
GROUP BY event_date
