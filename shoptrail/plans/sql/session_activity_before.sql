-- uses: cart_features
SELECT user_session, event_time, product_id, user_activity_count FROM cart_features
