-- The most frequent pairs and triples of cleaned tokens.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM texts
), runs AS (
    SELECT lower(token) || ' ' || lead(lower(token)) OVER text AS pair,
           pair || ' ' || lead(lower(token), 2) OVER text AS triple
    FROM occurrences
    WHERE lower(token) NOT IN (FROM stop_words) AND NOT regexp_full_match(token, '[[:punct:]]')
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT 2 AS gram_size, pair AS gram, count(*) AS n FROM runs GROUP BY ALL
    UNION ALL SELECT 3, triple, count(*) FROM runs GROUP BY triple
)
SELECT gram_size, (row_number() OVER (PARTITION BY gram_size ORDER BY n DESC, gram))::INT AS place, gram, n
FROM counts
WHERE gram IS NOT NULL
QUALIFY place <= if(gram_size = 2, 15, 10)
