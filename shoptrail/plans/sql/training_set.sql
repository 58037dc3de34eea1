-- uses: cart_features
SELECT user_session, event_time, product_id, event_weekday, label,
    (price - avg(price) OVER ()) / coalesce(nullif(stddev_pop(price) OVER (), 0), 1) AS price_z,
    (user_activity_count - avg(user_activity_count) OVER ())
        / coalesce(nullif(stddev_pop(user_activity_count) OVER (), 0), 1) AS activity_z,
    (category_popularity - avg(category_popularity) OVER ())
        / coalesce(nullif(stddev_pop(category_popularity) OVER (), 0), 1) AS popularity_z,
    hour AS event_hour, is_weekend, price_vs_category_avg,
    CASE WHEN category_level1 IS NULL THEN 0
         ELSE dense_rank() OVER (ORDER BY category_level1 NULLS LAST) - 1 END::INT AS level1_index,
    CASE WHEN category_level2 IS NULL THEN 0
         ELSE dense_rank() OVER (ORDER BY category_level2 NULLS LAST) - 1 END::INT AS level2_index
FROM cart_features
