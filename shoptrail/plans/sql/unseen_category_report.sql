-- uses: served_carts
SELECT level_no, category, count(*) AS carts,
    count(*) / (SELECT count(*) FROM served_carts) AS cart_share
FROM (
    SELECT 1 AS level_no, category_level1 AS category FROM served_carts
    UNION ALL SELECT 2, category_level2 FROM served_carts
)
WHERE category IS NOT NULL
    AND 'category_level' || level_no || '_' || category
        NOT IN (SELECT feature_name FROM model_features)
GROUP BY level_no, category
