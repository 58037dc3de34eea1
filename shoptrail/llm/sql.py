"""Reference implementations of some corpus queries in plain DuckDB SQL.

The queries compare words and lines directly, without hashing, and favour obvious correctness over
performance. They assume that ids are unique and non-null.
"""

LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest([
            array_to_string(words[start : start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
        FROM split WHERE len(words) > 0)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

CONTAMINATION_SQL = rf"""
WITH
split AS (
    SELECT doc_id, coalesce(regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])
        AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0),
windows AS (
    SELECT item_id, unnest([
        array_to_string(words[start : start + size - 1], ' ')
        FOR start IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM items),
phrases AS (
    SELECT doc_id, size, unnest([
        {{'start': start, 'phrase': array_to_string(words[start : start + size - 1], ' ')}}
        FOR start IN generate_series(1, len(words) - size + 1)], recursive := true)
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM split)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

REPEATED_RUNS_SQL = """
WITH
lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
    SELECT doc_id, number, bare
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines) WHERE bare != ''),
runs AS (
    SELECT doc_id, number AS first_line, lead(number) OVER onwards AS last_line,
        [bare, lead(bare) OVER onwards] AS run
    FROM filled
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY number)),
later AS (
    SELECT doc_id, first_line, last_line FROM runs WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
    UNION ALL
    SELECT doc_id, number, number FROM filled
    QUALIFY row_number() OVER (PARTITION BY bare ORDER BY doc_id, number) > 1
        AND (length(bare) >= 100
            OR count(*) OVER (PARTITION BY bare) >= 50
            OR count(*) OVER (PARTITION BY doc_id) = 1)),
deleted AS (
    SELECT DISTINCT doc_id, number, true AS gone
    FROM (SELECT doc_id, unnest(generate_series(first_line, last_line)) AS number FROM later))
SELECT doc_id,
    CASE WHEN any_value(text) IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '')
    END AS text,
    coalesce(list(number ORDER BY number) FILTER (gone), []) AS deleted_lines,
    count(gone) AS n_lines_deleted
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id
"""
