-- Every hit of two phrases with the text on either side.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM texts
), hits AS (
    SELECT 'stage' AS phrase, doc_id, place, 1 AS words, 36 AS width FROM occurrences WHERE lower(token) = 'stage'
    UNION ALL
    SELECT 'the stage', doc_id, place, 2, 34 FROM occurrences
    QUALIFY lower(token) = 'the' AND lead(lower(token)) OVER (PARTITION BY doc_id ORDER BY place) = 'stage'
)
SELECT phrase, doc_id, place::INT AS token_no, row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) AS hit_no,
       coalesce(right(array_to_string(tokens[greatest(place - width, 1):place], ' '), width), '') AS left_text,
       array_to_string(tokens[place + 1:place + words], ' ') AS hit_text,
       coalesce(left(array_to_string(tokens[place + words + 1:place + words + width], ' '), width), '') AS right_text,
       hit_no <= 25 AS is_shown
FROM hits JOIN texts USING (doc_id)
