SELECT
    row_number() OVER (
        ORDER BY event_time DESC NULLS FIRST,
            brand NULLS LAST, price NULLS LAST, category_level2 NULLS LAST
    )::INT AS recency,
    event_time, brand, price, category_level2
FROM raw_events
WHERE event_type = 'purchase'
QUALIFY recency <= 10
