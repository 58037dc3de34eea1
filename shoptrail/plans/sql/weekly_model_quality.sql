-- uses: logged_cases
SELECT week_start,
    count(*) AS cases,
    count(*) FILTER (label = 1) AS positives,
    avg((label = prediction)::INT) AS accuracy,
    (sum(mean_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * (cases - positives), 0) AS auc
FROM (
    SELECT *,
        rank() OVER (PARTITION BY week_start ORDER BY probability)
            + (count(*) OVER (PARTITION BY week_start, probability) - 1) / 2 AS mean_rank
    FROM (SELECT *, date_trunc('week', scored_at)::DATE AS week_start FROM logged_cases)
)
GROUP BY week_start
