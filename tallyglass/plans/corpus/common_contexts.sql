-- The most frequent contexts of 'stage', and of 'stage' and 'scene' together.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM texts
), contexts AS (
    SELECT lower(token) AS word, lag(lower(token), 1, '*START*') OVER text AS left_token,
           lead(lower(token), 1, '*END*') OVER text AS right_token
    FROM occurrences
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT 'stage' AS words, left_token, right_token, count(*) AS n FROM contexts WHERE word = 'stage' GROUP BY ALL
    UNION ALL
    SELECT 'stage scene', left_token, right_token, count(*) FROM contexts WHERE word IN ('stage', 'scene')
    GROUP BY ALL HAVING count(DISTINCT word) = 2
)
SELECT words, (row_number() OVER (PARTITION BY words ORDER BY n DESC, left_token, right_token))::INT AS place,
       left_token, right_token, n
FROM counts
QUALIFY place <= if(words = 'stage', 2, 20)
