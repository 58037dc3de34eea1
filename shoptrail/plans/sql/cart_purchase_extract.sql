SELECT user_session, event_time, event_type, price, event_weekday,
    category_level1, category_level2, category_code,
    rank() OVER (ORDER BY user_session NULLS LAST, event_time NULLS LAST) AS sort_rank
FROM raw_events
WHERE event_type IN ('cart', 'purchase')
