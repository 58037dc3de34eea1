-- uses: period_events
SELECT count(*) AS total_events,
    count(*) FILTER (event_type = 'purchase') AS total_purchases,
    ((20000 * total_purchases + total_events) // nullif(2 * total_events, 0)) / 100
        AS conversion_pct
FROM period_events
