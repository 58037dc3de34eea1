-- uses: stored_events | tiered_events, buying_sessions
SELECT category_level1, tier,
    count(*) AS carts,
    count(*) FILTER (bought IS NULL) AS abandoned,
    abandoned / carts AS abandon_rate,
    coalesce(sum(price) FILTER (bought IS NULL), 0) AS abandoned_value
FROM tiered_events
LEFT JOIN buying_sessions ON buyer IS NOT DISTINCT FROM user_session
WHERE event_type = 'cart' AND event_time BETWEEN TIMESTAMP '2024-07-01' AND TIMESTAMP '2025-01-01'
GROUP BY category_level1, tier
