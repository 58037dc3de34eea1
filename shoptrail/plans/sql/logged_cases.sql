-- Every logged score with its prediction and its session's label.
-- uses: buying_sessions
SELECT cart_scores.*, (probability >= 0.4::DOUBLE)::INT AS prediction, coalesce(bought, 0) AS label
FROM cart_scores
LEFT JOIN buying_sessions ON buyer IS NOT DISTINCT FROM user_session
