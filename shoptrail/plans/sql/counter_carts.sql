-- Every stored cart with the features that scoring from stored counters would give it.
-- uses: cart_features
SELECT cart_features.* REPLACE (
    coalesce(activity_count, 0) AS user_activity_count,
    coalesce(event_count, 0) AS category_popularity,
    0 AS hour, 0 AS is_weekend, 0 AS price_vs_category_avg
)
FROM cart_features
LEFT JOIN session_counters USING (user_session)
LEFT JOIN category_counters USING (category_code)
