-- The kinds of value under each header name, and the type that follows from them.
WITH lines AS (
    FROM raw_lines WHERE layout = 'clinic' AND line_text <> ''
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN
                  list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                                 lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x))
              END AS fields
    FROM lines
), cells AS (
    SELECT unnest(h.fields) AS column_name, unnest(d.fields) AS cell
    FROM split h LEFT JOIN split d ON d.file_id = h.file_id AND d.line_no <> 0 AND len(d.fields) = len(h.fields)
    WHERE h.line_no = 0
), counts AS (
    SELECT column_name, count(*) FILTER (cell NOT IN ('', 'NA')) AS n_present,
           count(*) FILTER (cell IN ('', 'NA')) AS n_missing,
           count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]{1,18}')) AS n_integer,
           count(*) FILTER (regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) - n_integer
               AS n_decimal,
           n_present - n_integer - n_decimal AS n_text
    FROM cells GROUP BY column_name
)
SELECT *, CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 OR n_present = 0 THEN 'double' ELSE 'bigint' END
              AS inferred_type,
       inferred_type <> 'string' AS is_numeric
FROM counts
