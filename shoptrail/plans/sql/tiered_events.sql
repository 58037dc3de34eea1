-- Every event with its price tier.
SELECT *,
    CASE WHEN price < 50 THEN 1 WHEN price <= 150 THEN 2 WHEN price <= 500 THEN 3
         WHEN price <= 1000 THEN 4 ELSE 5 END AS tier
FROM source
