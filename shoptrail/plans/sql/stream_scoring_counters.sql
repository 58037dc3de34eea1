-- uses: message_events
SELECT table_name, counter_key, sum(events)::BIGINT AS events
FROM (
    SELECT 'session_counters', user_session, activity_count FROM session_counters
    UNION ALL SELECT 'session_counters', user_session, 1 FROM message_events
    UNION ALL SELECT 'category_counters', category_code, event_count FROM category_counters
    UNION ALL SELECT 'category_counters', category_code, 1 FROM message_events
) AS counted(table_name, counter_key, events)
WHERE counter_key IS NOT NULL
GROUP BY ALL
