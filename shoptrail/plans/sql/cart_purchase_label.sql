-- uses: cart_features
SELECT user_session, event_time, product_id, label FROM cart_features
