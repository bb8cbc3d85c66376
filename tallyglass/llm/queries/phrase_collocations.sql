-- Each language's 2,000 most cohesive phrases of two to five words that occur a hundred times or more.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(
            range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY lang, phrase HAVING count(*) >= 100
), cuts AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, len(words))) AS cut
    FROM frequent AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM frequent AS longer
        WHERE longer.lang = own.lang AND longer.f >= own.f AND len(longer.words) > len(own.words)
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n,
           CAST(1000 * CAST(a AS HUGEINT) * n // (CAST(head.f AS HUGEINT) * rest.f) AS BIGINT) AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(cuts.words[:cut], ' ')
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(cuts.words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
