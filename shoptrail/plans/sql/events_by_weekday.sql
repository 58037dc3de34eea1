-- uses: period_events
SELECT dayofweek(event_time)::INT AS dow_index, rpad(dayname(event_time), 9, ' ') AS day_name,
    count(*) AS events
FROM period_events
GROUP BY ALL
