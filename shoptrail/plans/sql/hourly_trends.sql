-- Hourly purchase prices of the events in `source`, with their three-row trends.
SELECT date_trunc('hour', event_time) AS hour_start,
    avg(price) AS avg_price,
    max(price) AS max_price,
    avg(avg(price)) OVER recent AS avg_trend,
    max(max(price)) OVER recent AS peak_trend
FROM source
WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY hour_start
WINDOW recent AS (ORDER BY hour_start ROWS 2 PRECEDING)
