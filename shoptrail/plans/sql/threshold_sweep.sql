-- uses: logged_cases
SELECT range::INT AS threshold_pct,
    count(*) FILTER (label = 1 AND probability >= range / 100) AS tp,
    count(*) FILTER (label = 0 AND probability >= range / 100) AS fp,
    count(*) FILTER (label = 1 AND probability < range / 100) AS fn,
    count(*) FILTER (label = 0 AND probability < range / 100) AS tn,
    tp / greatest(tp + fp, 1) AS precision_score,
    tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM range(5, 100, 5) LEFT JOIN logged_cases ON true
GROUP BY range
