-- Five numbers per line, between spaces and tabs.
WITH split AS (
    SELECT file_id, line_no, regexp_extract_all(line_text, '[^ \t]+') AS fields
    FROM raw_lines WHERE layout = 'spaced' AND line_no <> 0
), fitted AS (
    SELECT *, list_transform(fields, lambda x, i: if(
                  if(i <= 3, regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                     regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INT) IS NOT NULL), x, NULL)) AS v
    FROM split WHERE len(fields) > 0
)
SELECT file_id, line_no, v[1]::DOUBLE AS presz, v[2]::DOUBLE AS postsz, v[3]::DOUBLE AS inc,
       v[4]::INT AS year, v[5]::INT AS lf,
       len(fields) = 5 AND list_count(v) + len(list_filter(fields, lambda x: x = 'NA')) = 5 AS is_valid
FROM fitted
