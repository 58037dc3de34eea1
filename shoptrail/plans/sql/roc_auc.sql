-- The rank-sum form of the area, tied scores sharing their mean rank.
-- uses: logged_cases
SELECT count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT label,
        rank() OVER (ORDER BY probability)
            + (count(*) OVER (PARTITION BY probability) - 1) / 2 AS mean_rank
    FROM logged_cases
)
