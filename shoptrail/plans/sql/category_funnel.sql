-- uses: period_events
WITH visits AS (
    SELECT category_level1, user_session, list(DISTINCT event_type) AS kinds
    FROM period_events
    WHERE user_session IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
    GROUP BY ALL
)
SELECT category_level1,
    count(*) FILTER (list_has_all(kinds, ['view'])) AS viewed,
    count(*) FILTER (list_has_all(kinds, ['view', 'cart'])) AS carted,
    count(*) FILTER (list_has_all(kinds, ['view', 'cart', 'purchase'])) AS bought,
    carted / nullif(viewed, 0) AS cart_rate,
    bought / nullif(carted, 0) AS buy_rate
FROM visits
GROUP BY category_level1
