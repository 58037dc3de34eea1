-- Activity and spend per user and session of the events in `source`.
SELECT user_id, user_session,
    count(*)::INT AS total_events,
    count(*) FILTER (event_type = 'view')::INT AS view_count,
    count(*) FILTER (event_type = 'cart')::INT AS cart_count,
    count(*) FILTER (event_type = 'purchase')::INT AS purchase_count,
    avg(price) AS avg_price,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS total_spent,
    count(DISTINCT event_time::DATE)::INT AS active_days,
    first(event_weekday ORDER BY weekday_events DESC, event_weekday) AS most_active_weekday
FROM (
    SELECT *,
        count(event_weekday) OVER (PARTITION BY user_id, user_session, event_weekday)
            AS weekday_events
    FROM source
)
GROUP BY user_id, user_session
