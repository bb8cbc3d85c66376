-- The long tokens and those containing 'ious', sorted and counted.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM occurrences GROUP BY token
), found AS (
    SELECT 'long' AS search_name, * FROM counts WHERE length(token) > 12
    UNION ALL SELECT 'ious', * FROM counts WHERE contains(token, 'ious')
)
SELECT *, row_number() OVER (PARTITION BY search_name ORDER BY token) AS place FROM found
