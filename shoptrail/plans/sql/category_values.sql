SELECT category_level1 AS category FROM raw_events WHERE category IS NOT NULL GROUP BY category
