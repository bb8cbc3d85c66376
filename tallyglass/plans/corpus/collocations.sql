-- The ten word pairs with the highest log-likelihood ratio.
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(body, ''), '[\pL\pN_]+|[^\pL\pN_\s\v\pZ\x{85}]+') AS tokens FROM corpus_files
), occurrences AS (
    SELECT doc_id, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM texts
), pairs AS (
    SELECT token AS first_word, lead(token) OVER (PARTITION BY doc_id ORDER BY place) AS second_word FROM occurrences
), words AS (
    SELECT token, count(*)::DOUBLE AS uses
    FROM occurrences WHERE length(token) >= 3 AND lower(token) NOT IN (FROM stop_words) GROUP BY token
), candidates AS (
    SELECT first_word, second_word, count(*) AS n, x.uses AS a, y.uses AS b
    FROM pairs JOIN words x ON x.token = first_word JOIN words y ON y.token = second_word
    GROUP BY ALL HAVING n >= 2
), cells AS (
    SELECT first_word, second_word, n, unnest([n, a - n, b - n, size - a - b + n]) AS observed,
           unnest([a * b, a * (size - b), (size - a) * b, (size - a) * (size - b)]) / size AS expected
    FROM candidates, (SELECT count(*) AS size FROM occurrences)
), scored AS (
    SELECT first_word, second_word, n, 2 * sum(observed * ln(observed / expected)) AS score
    FROM cells WHERE observed > 0 AND expected > 0 GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, first_word, second_word))::INT AS place, *
FROM scored
QUALIFY place <= 10
