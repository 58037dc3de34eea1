-- uses: logged_cases
WITH classes AS (
    SELECT kind::TEXT AS row_name,
        count(*) FILTER (label = kind AND prediction = kind) AS hits,
        count(*) FILTER (label = kind) AS support,
        coalesce(hits / nullif(count(*) FILTER (prediction = kind), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (VALUES (0), (1)) AS kinds(kind) LEFT JOIN logged_cases ON true
    GROUP BY kind
)
SELECT row_name, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0),
    sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg',
    sum(p * support) / greatest(sum(support), 1),
    sum(r * support) / greatest(sum(support), 1),
    sum(f * support) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM classes
