-- Every cart message with its score.
-- uses: served_carts, served_carts | model_inputs | reached_leaves | probabilities
SELECT * FROM served_carts JOIN probabilities USING (cart_id)
