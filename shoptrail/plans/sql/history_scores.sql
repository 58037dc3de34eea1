-- Every stored cart with its score.
-- uses: cart_features, cart_features | model_inputs | reached_leaves | probabilities
SELECT * FROM cart_features JOIN probabilities USING (cart_id)
