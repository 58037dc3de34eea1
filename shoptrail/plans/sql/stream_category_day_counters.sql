-- uses: message_events
SELECT 'category:' || category_code || ':popularity:' || strftime(event_time, '%Y%m%d')
    AS counter_key,
    count(*) AS events
FROM message_events
WHERE counter_key IS NOT NULL
GROUP BY counter_key
