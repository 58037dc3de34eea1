-- uses: cart_features | scaled_summary
SELECT feature_name, observed, mean AS scale_mean,
    CASE WHEN std = 0 THEN 1 ELSE std END AS scale_std
FROM scaled_summary
