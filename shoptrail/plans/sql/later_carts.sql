-- The carts from the default backtest cutoff on, priced against the category means before it.
-- uses: cart_features
SELECT cart_features.* REPLACE (price / nullif(past_avg, 0) AS price_vs_category_avg)
FROM cart_features
LEFT JOIN (
    SELECT category_code, avg(price) AS past_avg
    FROM cart_features
    WHERE event_time < TIMESTAMP '2024-11-01'
    GROUP BY category_code
) USING (category_code)
WHERE event_time >= TIMESTAMP '2024-11-01'
