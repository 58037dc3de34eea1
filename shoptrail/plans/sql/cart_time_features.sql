-- uses: cart_features
SELECT user_session, event_time, product_id, event_weekday, hour, is_weekend FROM cart_features
