-- uses: cart_features
SELECT user_session, event_time, product_id, category_code, category_popularity FROM cart_features
