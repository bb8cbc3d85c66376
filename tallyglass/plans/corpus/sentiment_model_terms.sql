-- Each term's document counts and smoothed chance in either class.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), terms AS (
    SELECT DISTINCT doc_id, category, lower(unnest(tokens)) AS term FROM texts
), classes AS (
    SELECT count(*) FILTER (category = 'pos') AS n_pos, count(*) FILTER (category = 'neg') AS n_neg FROM texts
), model AS (
    SELECT term, n_pos, n_neg, count(*) FILTER (category = 'pos') AS in_pos,
           count(*) FILTER (category = 'neg') AS in_neg,
           (in_pos + 0.5::DOUBLE) / (n_pos + 1) AS p_pos, (in_neg + 0.5::DOUBLE) / (n_neg + 1) AS p_neg
    FROM terms, classes
    WHERE category IN ('pos', 'neg')
    GROUP BY term, n_pos, n_neg
)
SELECT term, in_pos AS pos_docs, in_neg AS neg_docs, p_pos AS pos_chance, p_neg AS neg_chance FROM model
