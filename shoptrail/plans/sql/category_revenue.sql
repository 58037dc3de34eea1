-- uses: period_events
SELECT category_level1 AS category, sum(price) AS revenue,
    row_number() OVER (ORDER BY sum(price) DESC NULLS FIRST, category_level1)::INT AS revenue_rank
FROM period_events
WHERE event_type = 'purchase' AND category_level1 IS NOT NULL
GROUP BY category_level1
QUALIFY revenue_rank <= 7
