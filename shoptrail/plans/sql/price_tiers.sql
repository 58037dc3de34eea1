-- uses: stored_events | tiered_events
SELECT
    ['1. Budget (<$50)', '2. Entry ($50-$150)', '3. Mid-Range ($150-$500)',
     '4. Premium ($500-$1000)', '5. Luxury ($1000+)'][tier] AS price_tier,
    count(*) AS purchases
FROM tiered_events
WHERE event_type = 'purchase' AND category_level1 = 'electronics'
    AND event_time BETWEEN TIMESTAMP '2024-07-01' AND TIMESTAMP '2025-01-01'
GROUP BY tier
