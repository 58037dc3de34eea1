-- uses: cart_features, cart_features | model_inputs | reached_leaves
WITH stages AS (
    SELECT range::INT AS rounds FROM range(50, 501, 50)
), staged AS (
    SELECT rounds, cart_id, 1 / (1 + exp(-sum(leaf_value))) AS p
    FROM reached_leaves
    JOIN (SELECT tree_id, row_number() OVER (ORDER BY tree_id) AS place FROM model_trees)
        USING (tree_id)
    JOIN stages ON place <= rounds
    GROUP BY ALL
)
SELECT rounds,
    avg(-ln(CASE WHEN label = 1 THEN p ELSE 1 - p END)) AS log_loss,
    avg(((p >= 0.4::DOUBLE) = (label = 1))::INT) AS accuracy
FROM stages LEFT JOIN (staged JOIN cart_features USING (cart_id)) USING (rounds)
GROUP BY rounds
