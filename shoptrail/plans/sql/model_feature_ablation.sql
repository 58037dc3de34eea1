-- uses: feature_groups, history_scores
-- uses: cart_features | model_inputs | blanked_inputs | reached_leaves | probabilities
SELECT feature_group,
    avg(abs(blanked.probability - whole.probability)) AS mean_abs_change,
    count(*) FILTER (blanked.prediction <> whole.prediction) AS flipped
FROM feature_groups
LEFT JOIN probabilities AS blanked ON split_part(blanked.cart_id, ':', 2) = feature_group
LEFT JOIN history_scores AS whole ON split_part(blanked.cart_id, ':', 1)::BIGINT = whole.cart_id
GROUP BY feature_group
