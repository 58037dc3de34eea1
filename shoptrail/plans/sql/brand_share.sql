-- uses: period_events
SELECT brand, count(*) AS purchases,
    row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS brand_rank
FROM period_events
WHERE event_type = 'purchase' AND brand IS NOT NULL
GROUP BY brand
QUALIFY brand_rank <= 8
