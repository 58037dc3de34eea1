-- The daily rollup of events that have their tier.
SELECT event_time::DATE AS event_date, event_type, category_level1, brand, tier,
    count(*) AS events, count(price) AS priced_events,
    sum(price) AS price_sum, max(price) AS price_max
FROM source
WHERE event_time IS NOT NULL
GROUP BY ALL
