-- uses: served_carts | model_inputs
SELECT cart_id AS message_id, list(input ORDER BY feature_no) AS features
FROM model_inputs
GROUP BY cart_id
