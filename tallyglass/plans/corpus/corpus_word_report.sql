-- The ten most frequent terms and the corpus's size at three stages of cleaning.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM texts
), content AS (
    FROM occurrences WHERE lower(token) NOT IN (FROM stop_words)
), counts AS (
    SELECT 'raw' AS stage, token AS term, count(*) AS n FROM occurrences GROUP BY ALL
    UNION ALL SELECT 'no_stop', token, count(*) FROM content GROUP BY ALL
    UNION ALL SELECT 'clean', lower(token), count(*) FROM content
        WHERE NOT regexp_full_match(token, '[[:punct:]]') GROUP BY ALL
)
SELECT stage, (row_number() OVER (PARTITION BY stage ORDER BY n DESC, term))::INT AS place, term, n,
       (sum(n) OVER (PARTITION BY stage))::BIGINT AS stage_tokens, count(*) OVER (PARTITION BY stage) AS stage_terms
FROM counts
QUALIFY place <= 10
