-- One row per sentence. Each token is read with the white space after it, to see whether it closes one.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(body, '(?:[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+)[\s\v\pZ\x{85}]?') AS spaced
    FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(spaced))) AS place, unnest(spaced) AS piece FROM texts
), numbered AS (
    SELECT doc_id, place, regexp_replace(piece, '[\s\v\pZ\x{85}]$', '') AS token,
           count(*) FILTER (regexp_matches(piece, '[.!?].*[\s\v\pZ\x{85}]$'))
               OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed
    FROM occurrences
)
SELECT doc_id, closed::INT AS sentence_no, min(place)::INT AS first_token_no, list(token ORDER BY place) AS tokens
FROM numbered
GROUP BY doc_id, closed
