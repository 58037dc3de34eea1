-- uses: served_scores
SELECT message_id, user_session, price, probability, prediction FROM served_scores
