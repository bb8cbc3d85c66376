-- The 30 presences and absences of a term whose chances differ most between the classes.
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
), features AS (
    SELECT term, true AS is_present, in_pos AS pos_docs, in_neg AS neg_docs, n_pos, n_neg FROM model
    UNION ALL SELECT term, false, n_pos - in_pos, n_neg - in_neg, n_pos, n_neg FROM model
), chances AS (
    SELECT *, (pos_docs + 0.5::DOUBLE) / (n_pos + 1) AS p, (neg_docs + 0.5::DOUBLE) / (n_neg + 1) AS q,
           greatest(p, q) / least(p, q) AS ratio
    FROM features WHERE pos_docs > 0 AND neg_docs > 0
)
SELECT (row_number() OVER (ORDER BY round(ratio, 9) DESC, term, is_present))::INT AS place,
       term, is_present, pos_docs, neg_docs, if(q > p, 'neg', 'pos') AS favours, ratio
FROM chances
QUALIFY place <= 30
