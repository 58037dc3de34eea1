-- uses: conversion_rate, brand_share, monthly_revenue, price_tiers, category_revenue
-- uses: events_by_weekday, price_volatility, live_purchases, category_values, live_prediction
SELECT 'conversion_rate' AS panel, 'all' AS item, conversion_pct AS amount FROM conversion_rate
UNION ALL SELECT 'brand_share', brand, purchases FROM brand_share
UNION ALL SELECT 'monthly_revenue', strftime(month_start, '%Y-%m'), revenue FROM monthly_revenue
UNION ALL SELECT 'price_tiers', price_tier, purchases FROM price_tiers
UNION ALL SELECT 'category_revenue', category, revenue FROM category_revenue
UNION ALL SELECT 'events_by_weekday', dow_index::TEXT, events FROM events_by_weekday
UNION ALL SELECT 'price_volatility', strftime(hour_start, '%Y-%m-%d %H'), avg_trend
    FROM price_volatility
UNION ALL SELECT 'live_purchases', recency::TEXT, price FROM live_purchases
UNION ALL SELECT 'category_values', category, NULL FROM category_values
UNION ALL SELECT 'live_prediction', 'all', probability FROM live_prediction
