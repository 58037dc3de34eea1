-- Every message with its wire fields as text.
SELECT message_id, topic_partition, topic_offset, arrived_at,
    body IS NOT NULL AS is_object,
    body ->> '$.event_id' AS event_id,
    body ->> '$.event_time' AS event_time,
    body ->> '$.event_type' AS event_type,
    body ->> '$.product_id' AS product_id,
    body ->> '$.category_code' AS category_code,
    body ->> '$.brand' AS brand,
    body ->> '$.price' AS price,
    body ->> '$.user_id' AS user_id,
    body ->> '$.user_session' AS user_session
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
        THEN payload END AS body
    FROM topic_messages
)
