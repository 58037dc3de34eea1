WITH entries AS (
    SELECT 1 AS part, entry_id AS place, ts, probability, prediction, price FROM stored_score_log
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY scored_at, score_id),
        epoch_ms(scored_at), probability, (probability >= 0.4::DOUBLE)::INT, price
    FROM cart_scores
)
SELECT row_number() OVER (ORDER BY part, place)::INT AS log_no, ts, probability, prediction, price
FROM (SELECT * FROM entries ORDER BY part DESC, place DESC LIMIT 10000)
