-- uses: period_events
SELECT date_trunc('month', event_time)::TIMESTAMP AS month_start, sum(price) AS revenue
FROM period_events
WHERE event_type = 'purchase'
GROUP BY month_start
