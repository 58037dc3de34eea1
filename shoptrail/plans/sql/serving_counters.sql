SELECT 'user_activity:' || user_session AS counter_key, count(*) AS events
FROM raw_events WHERE user_session IS NOT NULL GROUP BY user_session
UNION ALL
SELECT 'category_stats:' || category_code, count(*)
FROM raw_events WHERE category_code IS NOT NULL GROUP BY category_code
