SELECT category_level1 AS category, sum(price) AS total_sales
FROM raw_events
WHERE event_type = 'purchase' AND category IS NOT NULL
GROUP BY category
