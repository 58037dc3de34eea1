-- The leaf that the inputs in `source` reach in each tree, found by walking down from the root.
WITH RECURSIVE tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
    FROM model_trees
), inputs AS MATERIALIZED (
    SELECT * FROM source
), walk AS (
    SELECT cart_id, tree_id, 0 AS node_no FROM (SELECT DISTINCT cart_id FROM inputs), model_trees
    UNION ALL
    SELECT cart_id, tree_id,
        CASE WHEN coalesce(input <= threshold, missing_left) THEN left_node ELSE right_node END
    FROM walk
    JOIN tree_nodes USING (tree_id, node_no)
    JOIN inputs USING (cart_id, feature_name)
)
SELECT cart_id, tree_id, leaf_value
FROM walk JOIN tree_nodes USING (tree_id, node_no)
WHERE leaf_value IS NOT NULL
