-- Every data line with its place in its file and, if it has nine fields, its typed values.
WITH split AS (
    SELECT line_id, file_name, line_no,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no,
        ceil(count(*) OVER (PARTITION BY file_name) / 5) AS unit,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM export_lines
    WHERE line_no > 0
), unquoted AS (
    SELECT *, CASE WHEN len(fields) = 9 THEN
        [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN fields]
    END AS f
    FROM split
)
SELECT line_id, file_name, line_no, row_no, unit, f IS NOT NULL AS is_whole,
    CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d UTC')
         THEN TRY_CAST(f[1][:19] AS TIMESTAMP) END AS event_time,
    f[2] AS event_type,
    CASE WHEN regexp_full_match(f[3], '[+-]?\d+') THEN TRY_CAST(f[3] AS BIGINT) END AS product_id,
    f[5] AS category_code,
    f[6] AS brand,
    CASE WHEN regexp_full_match(f[7], '[+-]?(\d+\.?\d*|\.\d+)')
         THEN TRY_CAST(f[7] AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(f[8], '[+-]?\d+') THEN TRY_CAST(f[8] AS BIGINT) END AS user_id,
    f[9] AS user_session
FROM unquoted
