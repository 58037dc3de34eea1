-- uses: history_scores, counter_carts | model_inputs | reached_leaves | probabilities
SELECT category_level1,
    count(*) AS carts,
    avg(training.probability) AS mean_training,
    avg(serving.probability) AS mean_serving,
    avg(abs(training.probability - serving.probability)) AS mean_abs_gap,
    count(*) FILTER (training.prediction <> serving.prediction) AS flipped
FROM history_scores AS training JOIN probabilities AS serving USING (cart_id)
GROUP BY category_level1
