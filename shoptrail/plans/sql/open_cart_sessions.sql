-- uses: buying_sessions, stream_latest_prediction
WITH sessions AS (
    SELECT user_session, count(*) AS carts, sum(price) AS cart_value,
        max(event_time) AS last_cart_time
    FROM raw_events
    ANTI JOIN buying_sessions ON buyer = user_session
    WHERE event_type = 'cart' AND user_session IS NOT NULL
    GROUP BY user_session
)
SELECT sessions.*, probability, prediction, probability * cart_value AS expected_revenue
FROM sessions LEFT JOIN stream_latest_prediction USING (user_session)
