-- Each document's tokens: all, without stop words, and fully cleaned.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM texts
), kept AS (
    SELECT doc_id, list(token ORDER BY place) AS without_stop_words,
           list(lower(token) ORDER BY place) FILTER (NOT regexp_full_match(token, '[[:punct:]]')) AS clean_tokens
    FROM occurrences WHERE lower(token) NOT IN (FROM stop_words) GROUP BY doc_id
)
SELECT doc_id, tokens, len(tokens)::INT AS n_tokens, coalesce(without_stop_words, []) AS without_stop_words,
       coalesce(clean_tokens, []) AS clean_tokens
FROM texts LEFT JOIN kept USING (doc_id)
