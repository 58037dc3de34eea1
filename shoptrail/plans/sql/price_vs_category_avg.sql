-- uses: cart_features
SELECT user_session, event_time, product_id, category_code, price,
    category_avg, price_vs_category_avg
FROM cart_features
