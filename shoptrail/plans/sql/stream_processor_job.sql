-- uses: all_events, stream_minute_sales_upsert, stream_cart_counts, served_scores
WITH scores AS (
    SELECT user_session, probability, row_number() OVER (ORDER BY arrived_at, message_id) AS place
    FROM served_scores
), predictions AS (
    SELECT arg_max(probability, place) AS probability
    FROM (SELECT * FROM scores
        UNION ALL SELECT user_session, probability, 0 FROM stored_predictions)
    GROUP BY user_session
), score_log AS (
    SELECT 1 AS part, entry_id AS place, probability FROM stored_score_log
    UNION ALL SELECT 2, place, probability FROM scores
    ORDER BY part DESC, place DESC
    LIMIT 10000
)
SELECT 'facts' AS target, count(*) AS row_count, sum(price) AS total FROM all_events
UNION ALL SELECT 'minute_totals', count(*), sum(total_sales) FROM stream_minute_sales_upsert
UNION ALL SELECT 'cart_counts', count(*), sum(cart_count)::DOUBLE FROM stream_cart_counts
UNION ALL SELECT 'predictions', count(*), sum(probability) FROM predictions
UNION ALL SELECT 'score_log', count(*), sum(probability) FROM score_log
