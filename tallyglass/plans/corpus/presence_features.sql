-- Each labelled review as the numbers of the terms that it contains.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), reviews AS (
    FROM texts WHERE category IN ('pos', 'neg')
), terms AS (
    SELECT doc_id, lower(unnest(tokens)) AS term FROM reviews
), vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_no FROM terms GROUP BY term
), features AS (
    SELECT doc_id, list_sort(list(DISTINCT term_no)) AS numbers FROM terms JOIN vocabulary USING (term) GROUP BY doc_id
)
SELECT doc_id, category, coalesce(numbers, []) AS term_numbers, len(term_numbers)::INT AS n_terms,
       (SELECT count(*) FROM vocabulary) AS vocabulary_size
FROM reviews LEFT JOIN features USING (doc_id)
