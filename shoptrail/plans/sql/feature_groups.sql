-- The groups of model inputs that an ablation blanks.
SELECT unnest([
    'price', 'event_weekday', 'user_activity_count', 'category_popularity', 'hour', 'is_weekend',
    'price_vs_category_avg', 'category_level1', 'category_level2'
]) AS feature_group
