-- Headerless CSV lines under supplied names, numbered per file.
WITH lines AS (
    SELECT * FROM (
        SELECT file_id, line_no, if(line_no = 0, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line_text
        FROM raw_lines WHERE layout = 'pulse'
    ) WHERE line_text <> ''
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN
                  list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                                 lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x))
              END AS fields
    FROM lines
), judged AS (
    SELECT *, coalesce(
                  len(fields) <= 10
                  AND (fields[1] = ''
                       OR regexp_full_match(fields[1], '[+-]?[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL)
                  AND (coalesce(fields[3], '') = ''
                       OR regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
                  false) AS is_valid
    FROM split
)
SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
       v[1]::BIGINT AS patient_id, v[2] AS full_name, v[3]::DOUBLE AS age, v[4] AS weight,
       v[5] AS m0006, v[6] AS m0612, v[7] AS m1218, v[8] AS f0006, v[9] AS f0612, v[10] AS f1218, is_valid
FROM (SELECT *, if(is_valid, list_transform(fields, lambda x: nullif(x, '')), NULL) AS v FROM judged)
