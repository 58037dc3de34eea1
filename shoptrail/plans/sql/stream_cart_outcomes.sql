-- uses: message_events
SELECT cart.message_id, cart.user_session,
    (count(purchase.message_id) > 0)::INT AS label,
    min(date_diff('second', cart.event_time, purchase.event_time))
        FILTER (purchase.event_time >= cart.event_time) AS seconds_to_purchase
FROM (SELECT * FROM message_events WHERE event_type = 'cart') AS cart
LEFT JOIN (SELECT * FROM message_events WHERE event_type = 'purchase') AS purchase
    ON purchase.user_session IS NOT DISTINCT FROM cart.user_session
GROUP BY cart.message_id, cart.user_session
