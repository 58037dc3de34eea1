-- Every message as a typed event.
-- uses: message_fields
SELECT *,
    string_split(category_code, '.')[1] AS category_level1,
    string_split(category_code, '.')[2] AS category_level2,
    (dayofweek(event_time) + 1)::INT AS event_weekday
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
             THEN TRY_CAST(event_time AS TIMESTAMP) END AS event_time,
        CASE WHEN regexp_full_match(product_id, '[+-]?\d+')
             THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
        CASE WHEN regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)')
             THEN TRY_CAST(price AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(user_id, '[+-]?\d+')
             THEN TRY_CAST(user_id AS BIGINT) END AS user_id
    )
    FROM message_fields
)
