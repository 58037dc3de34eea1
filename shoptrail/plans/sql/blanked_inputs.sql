-- The inputs in `source` once per feature group, with that group's inputs at 0.
-- uses: feature_groups
SELECT cart_id || ':' || feature_group AS cart_id, feature_name,
    CASE WHEN feature_group IN (feature_name, regexp_extract(feature_name, '^category_level[12]'))
         THEN 0 ELSE input END AS input
FROM source, feature_groups
