-- uses: message_events
SELECT message_id, event_id, event_time, event_type, user_session, price
FROM message_events
QUALIFY event_id IS NULL
    OR row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, message_id) = 1
