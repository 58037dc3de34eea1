-- uses: message_events, all_events | customer_summary
SELECT *, NOT EXISTS (
    FROM raw_events AS e
    WHERE e.user_id IS NOT DISTINCT FROM c.user_id
        AND e.user_session IS NOT DISTINCT FROM c.user_session
) AS is_new
FROM customer_summary AS c
SEMI JOIN message_events AS m
    ON m.user_id IS NOT DISTINCT FROM c.user_id
        AND m.user_session IS NOT DISTINCT FROM c.user_session
