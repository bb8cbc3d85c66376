-- Each benchmark item's ten best documents by BM25 in whole numbers.
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM documents
    )
    GROUP BY doc_id, term
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS length FROM counts
), weighed AS (
    SELECT doc_id, term, tf,
           CAST(floor(1000 * ln((2 * size + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS BIGINT) AS weight,
           10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * size // length AS norm
    FROM counts, corpus
), scores AS (
    SELECT item_id, doc_id, CAST(sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm))) AS BIGINT) AS score
    FROM weighed JOIN wanted USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
