-- Count, mean and population deviation of the scaled features of the carts in `source`.
SELECT 'price' AS feature_name, count(price) AS observed, avg(price) AS mean,
    stddev_pop(price) AS std
FROM source
UNION ALL
SELECT 'user_activity_count', count(*), avg(user_activity_count), stddev_pop(user_activity_count)
FROM source
UNION ALL
SELECT 'category_popularity', count(*), avg(category_popularity), stddev_pop(category_popularity)
FROM source
