-- Headed CSV lines under a declared schema, with the lines that don't fit flagged.
WITH lines AS (
    FROM raw_lines WHERE layout = 'clinic' AND line_no <> 0 AND line_text <> ''
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN
                  list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                                 lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x))
              END AS fields
    FROM lines
), marked AS (
    SELECT *, list_transform(fields, lambda x: if(x IN ('', 'NA'), NULL, x)) AS f FROM split
), judged AS (
    SELECT *, coalesce(len(f) = 14 AND list_bool_and(list_transform(f, lambda x, i:
                  x IS NULL OR i IN (2, 3, 6)
                  OR if(i = 10, regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                        regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL))), false) AS is_valid
    FROM marked
)
SELECT file_id, line_no, v[1]::BIGINT AS age, v[2] AS sex, v[3] AS cp, v[4]::BIGINT AS trestbps, v[5]::BIGINT AS chol,
       v[6] AS fbs, v[7]::BIGINT AS restecg, v[8]::BIGINT AS thalach, v[9]::BIGINT AS exang, v[10]::DOUBLE AS oldpeak,
       v[11]::BIGINT AS slope, v[12]::BIGINT AS ca, v[13]::BIGINT AS thal, v[14]::BIGINT AS state,
       is_valid, if(is_valid, NULL, line_text) AS bad_line
FROM (SELECT *, if(is_valid, f, NULL) AS v FROM judged)
