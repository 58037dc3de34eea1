-- uses: history_scores
SELECT user_session, event_time, product_id, price, probability, prediction FROM history_scores
