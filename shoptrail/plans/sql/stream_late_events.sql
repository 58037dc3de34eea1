-- uses: message_events
SELECT message_id, topic_partition, event_time,
    date_diff('second', event_time, max(event_time) OVER earlier) AS seconds_behind
FROM message_events
WINDOW earlier AS (
    PARTITION BY topic_partition ORDER BY topic_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY seconds_behind > 300
