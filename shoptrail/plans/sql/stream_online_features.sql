-- Stored events have no arrival time, and come before every message.
-- uses: all_events
SELECT message_id,
    CASE WHEN user_session IS NULL THEN 0
         ELSE row_number() OVER (PARTITION BY user_session
             ORDER BY arrived_at NULLS FIRST, message_id) - 1
    END AS user_activity_count,
    CASE WHEN category_code IS NULL OR event_time IS NULL THEN 0
         ELSE row_number() OVER (
             PARTITION BY category_code, event_time::DATE
                 ORDER BY arrived_at NULLS FIRST, message_id
         ) - 1
    END AS category_popularity
FROM all_events
QUALIFY message_id IS NOT NULL AND event_type = 'cart'
