WITH kinds AS (
    SELECT *, count(*) AS copies FROM raw_events GROUP BY ALL
)
SELECT event_time::DATE AS event_date,
    sum(copies)::BIGINT AS rows_before,
    count(coalesce(
        event_time::TEXT, event_type, product_id::TEXT, category_code, brand, price::TEXT,
        user_id::TEXT, user_session, category_level1, category_level2, event_weekday::TEXT
    )) AS rows_after,
    sum(price) FILTER (event_type = 'purchase') AS revenue_after
FROM kinds
GROUP BY event_date
