WITH stale AS (
    SELECT 'session_counters' AS table_name, user_session AS key, activity_count AS was
    FROM session_counters
    UNION ALL SELECT 'category_counters', category_code, event_count FROM category_counters
), fresh AS (
    SELECT 'session_counters' AS table_name, user_session AS key, count(*) AS events
    FROM raw_events WHERE user_session IS NOT NULL GROUP BY user_session
    UNION ALL
    SELECT 'category_counters', category_code, count(*)
    FROM raw_events WHERE category_code IS NOT NULL GROUP BY category_code
)
SELECT table_name,
    count(events) AS keys,
    count(events) FILTER (was IS NULL) AS added,
    count(*) FILTER (was <> events) AS corrected,
    count(was) FILTER (events IS NULL) AS retired,
    avg(abs(events - coalesce(was, 0))) AS mean_abs_error
FROM (VALUES ('session_counters'), ('category_counters')) AS names(table_name)
LEFT JOIN (SELECT * FROM stale FULL JOIN fresh USING (table_name, key)) USING (table_name)
GROUP BY table_name
