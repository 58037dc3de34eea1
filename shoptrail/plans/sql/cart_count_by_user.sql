SELECT user_id, count(*) AS cart_count FROM raw_events WHERE event_type = 'cart' GROUP BY user_id
