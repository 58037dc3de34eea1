SELECT user_session, probability, (probability >= 0.4::DOUBLE)::INT AS prediction, scored_at,
    count(*) OVER (PARTITION BY user_session) AS scores
FROM cart_scores
QUALIFY row_number() OVER (PARTITION BY user_session ORDER BY scored_at DESC, score_id DESC) = 1
