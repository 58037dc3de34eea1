WITH carts AS (
    SELECT * FROM raw_events WHERE event_type = 'cart'
), flags AS (
    SELECT level, value, count(*) AS carts
    FROM (
        SELECT 'category_level1' AS level, category_level1 AS value FROM carts
        UNION ALL SELECT 'category_level2', category_level2 FROM carts
    )
    WHERE value IS NOT NULL
    GROUP BY level, value
    QUALIFY value > min(value) OVER (PARTITION BY level)
)
SELECT level || '_' || value AS feature_name,
    (6 + row_number() OVER (ORDER BY level, value))::INT AS feature_no,
    carts
FROM flags
