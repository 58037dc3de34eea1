-- Every cart message with the features that scoring from stored counters gives it.
-- uses: message_events
SELECT message_id AS cart_id, message_id, arrived_at, user_session, price, event_weekday,
    coalesce(activity_count, 0) AS user_activity_count,
    coalesce(event_count, 0) AS category_popularity,
    0 AS hour, 0 AS is_weekend, 0 AS price_vs_category_avg,
    nullif(category_level1, '') AS category_level1,
    nullif(category_level2, '') AS category_level2
FROM message_events
LEFT JOIN session_counters USING (user_session)
LEFT JOIN category_counters USING (category_code)
WHERE event_type = 'cart'
