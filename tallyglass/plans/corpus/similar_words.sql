-- The twenty words that share the most contexts with 'stage'.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM texts
), contexts AS (
    SELECT lower(token) AS word, lag(lower(token), 1, '*START*') OVER text AS left_token,
           lead(lower(token), 1, '*END*') OVER text AS right_token
    FROM occurrences
    WHERE regexp_full_match(token, '\pL+')
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT word, count(DISTINCT (left_token, right_token)) AS shared_contexts
    FROM contexts SEMI JOIN (FROM contexts WHERE word = 'stage') USING (left_token, right_token)
    WHERE word <> 'stage'
    GROUP BY word
)
SELECT (row_number() OVER (ORDER BY shared_contexts DESC, word))::INT AS place, * FROM counts QUALIFY place <= 20
