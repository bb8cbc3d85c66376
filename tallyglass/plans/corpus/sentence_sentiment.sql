-- Each sentence of the unlabelled reviews, judged by the known words in it.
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
), sentences AS (
    SELECT doc_id, unnest(range(len(pieces)))::INT AS sentence_no, unnest(pieces) AS sentence
    FROM (SELECT doc_id, string_split(lower(body), '.') AS pieces FROM corpus_files WHERE category IS NULL)
), evidence AS (
    SELECT doc_id, sentence_no, count(*) AS known, sum(ln(p_pos / p_neg)) AS gain
    FROM (SELECT DISTINCT doc_id, sentence_no, unnest(string_split(sentence, ' ')) AS term FROM sentences)
    JOIN model USING (term)
    WHERE term NOT IN (FROM stop_words)
    GROUP BY ALL
), scored AS (
    SELECT doc_id, sentence_no, sentence, coalesce(known, 0)::INT AS known_words,
           ln((n_pos + 0.5::DOUBLE) / (n_neg + 0.5)) + coalesce(gain, 0) AS score
    FROM sentences LEFT JOIN evidence USING (doc_id, sentence_no) CROSS JOIN classes
    WHERE sentence <> ''
)
SELECT * EXCLUDE (score), if(abs(score) <= 1e-9, 0, score) AS log_odds, if(log_odds < 0, 'neg', 'pos') AS predicted
FROM scored
