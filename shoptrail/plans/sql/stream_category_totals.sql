-- uses: message_events
SELECT category_level1 AS category,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    ((20000 * purchases + events) // (2 * events)) / 100 AS conversion_pct,
    sum(price) FILTER (event_type = 'purchase') AS total_sales
FROM message_events
GROUP BY category
