-- The model's score for each cart, from the leaves in `source`.
SELECT cart_id, 1 / (1 + exp(-sum(leaf_value))) AS probability,
    (probability >= 0.4::DOUBLE)::INT AS prediction
FROM source
GROUP BY cart_id
