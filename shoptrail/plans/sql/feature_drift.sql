-- uses: served_carts | scaled_summary
SELECT feature_name, observed, mean AS current_mean, std AS current_std,
    (mean - scale_mean) / CASE WHEN scale_std = 0 THEN 1 ELSE scale_std END AS mean_shift
FROM scaled_summary LEFT JOIN model_features USING (feature_name)
