-- uses: message_events
SELECT user_id, sum(cart_count)::BIGINT AS cart_count
FROM (
    SELECT user_id, cart_count FROM stored_cart_counts
    UNION ALL SELECT user_id, 1 FROM message_events WHERE event_type = 'cart'
)
GROUP BY user_id
