-- uses: message_events
WITH lagged AS (
    SELECT event_type, event_time, price,
        epoch(max(event_time) OVER (
            PARTITION BY topic_partition ORDER BY topic_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) - epoch(event_time) AS behind
    FROM message_events
)
SELECT limit_seconds,
    count(behind) AS late_events,
    count(behind) / nullif((SELECT count(event_time) FROM lagged), 0) AS late_share,
    count(*) FILTER (event_type = 'purchase') AS late_purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS late_revenue
FROM (VALUES (0), (60), (300), (900), (3600), (21600), (86400)) AS limits(limit_seconds)
LEFT JOIN lagged ON behind > limit_seconds
GROUP BY limit_seconds
