-- The scaled inputs of the carts in `source`, one row per cart and feature.
SELECT cart_id, feature_name, feature_no,
    CASE WHEN scale_mean IS NULL OR scale_std IS NULL THEN value
         ELSE (value - scale_mean) / coalesce(nullif(scale_std, 0), 1) END AS input
FROM (
    SELECT cart_id, model_features.*,
        CASE feature_name
            WHEN 'price' THEN price
            WHEN 'event_weekday' THEN event_weekday
            WHEN 'user_activity_count' THEN user_activity_count
            WHEN 'category_popularity' THEN category_popularity
            WHEN 'hour' THEN hour
            WHEN 'is_weekend' THEN is_weekend
            WHEN 'price_vs_category_avg' THEN price_vs_category_avg
            WHEN 'category_level1_' || category_level1 THEN 1
            WHEN 'category_level2_' || category_level2 THEN 1
            ELSE 0
        END::DOUBLE AS value
    FROM source, model_features
)
