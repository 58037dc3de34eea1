-- uses: counter_carts
SELECT user_session, event_time, product_id, category_code, user_activity_count, category_popularity
FROM counter_carts
