WITH entries AS (
    SELECT *, row_number() OVER (ORDER BY scored_at DESC, score_id DESC) AS age
    FROM cart_scores
    QUALIFY age <= 10000
)
SELECT count(*) AS log_length,
    first(probability ORDER BY age) AS probability,
    first(probability >= 0.4::DOUBLE ORDER BY age)::INT AS prediction,
    first(price ORDER BY age) FILTER (price IS NOT NULL) AS price
FROM entries
