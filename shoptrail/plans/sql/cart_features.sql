-- Every cart with its label and its unscaled history features.
-- uses: buying_sessions
WITH counted AS (
    SELECT *,
        CASE WHEN user_session IS NULL OR event_time IS NULL THEN 0
             ELSE rank() OVER (PARTITION BY user_session ORDER BY event_time NULLS LAST) - 1
        END AS user_activity_count,
        CASE WHEN category_code IS NULL OR event_time IS NULL THEN 0
             ELSE rank() OVER (PARTITION BY category_code, event_time::DATE ORDER BY event_time) - 1
        END AS category_popularity
    FROM raw_events
)
SELECT counted.*,
    row_number() OVER (ORDER BY counted) AS cart_id,
    coalesce(bought, 0) AS label,
    hour(event_time)::INT AS hour,
    CASE WHEN event_weekday IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN category_code IS NOT NULL
         THEN avg(price) OVER (PARTITION BY category_code) END AS category_avg,
    price / nullif(category_avg, 0) AS price_vs_category_avg
FROM counted
LEFT JOIN buying_sessions ON buyer IS NOT DISTINCT FROM user_session
WHERE event_type = 'cart'
